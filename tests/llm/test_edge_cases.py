"""Small cases in which a result is easy to get wrong."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from verst.llm import license_scan, mixing, pii, token_store
from verst.llm.shingles import slices


def test_sources_that_stop_together_share_what_is_left(spark):
    rows = [(i, " ".join(["w"] * n), s) for i, (s, n) in enumerate([("a", 300), ("b", 100), ("c", 200)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.source_size: r.target for r in mixing.mix(docs).collect()} == {300: 450.0, 100: 150.0, 200: 300.0}


@pytest.mark.parametrize("license", ["BSD-3-Clause", "BSD-2-Clause", "GPL-3.0", "AGPL-3.0", "LGPL-2.1", "MPL-2.0", "Unlicense", "ISC"])
def test_a_license_text_is_found_whole_under_its_own_name(spark, license):
    texts = [t.partition("\n")[::2] for t in open(license_scan.__file__.replace("license_scan.py", "licenses.txt")).read().split("== ")[1:]]
    text = max((body.strip() for name, body in texts if name == license), key=len)
    docs = spark.createDataFrame([(1, f"Some words before. {text} And some after.")], "doc_id long, text string")
    (row,) = license_scan.find_licenses(docs).collect()
    assert (row.license, row.coverage, row.start) == (license, 1.0, 19)
    assert row.end == 19 + len(text.rstrip("./"))


# Made-up people.
@pytest.mark.parametrize("key", [pii.TRIAL_KEY, "a", "b", "c"])
def test_no_name_stays_as_it_is(key):
    secret = key.encode()
    for pool in pii.GIVEN_NAMES:
        names = pool.split()
        new = [pii.surrogate_name(name, secret) for name in names]
        assert sorted(new) == sorted(names) and not any(a == b for a, b in zip(new, names))
    values = [pii.replace_number(v, 500, secret, "t") for v in range(500)]
    assert sorted(values) == list(range(500)) and not any(i == v for i, v in enumerate(values))
    for person in ("Olga Berg", "Ingrid Larsen", "Wei Chen"):
        new, found = pii.replace_entities(f"Then {person} left.", secret)
        assert found == [f"name:5:{5 + len(person)}"] and not set(person.split()) & set(new.replace(".", "").split())
    assert pii.replace_entities("Frau Ingrid Berg", secret)[0].split()[1] in pii.GIVEN_NAMES[1].split()


def test_special_tokens_in_texts_are_encoded_as_the_tokenizer_does():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("no vocabulary file")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    texts = ["one two", "one <|endoftext|> two", "<|endoftext|>", "", "ends <|endoftext|>", "<|endoftext", "|> two"]
    found = token_store.Encoder(path)(pa.array(texts))
    assert [ids.tolist() for ids in found] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_slices_keep_all_rows_and_little_text_each():
    texts = pa.RecordBatch.from_arrays([pa.array([f"{i} " * 5000 for i in range(100)] + [None, ""])], ["text"])
    parts = list(slices(texts))
    assert pa.Table.from_batches(parts).column("text").to_pylist() == texts.column("text").to_pylist()
    assert max(sum(len(t or "") for t in part.column("text").to_pylist()) for part in parts) <= 1 << 19
