"""The training-data operators on small tables that each test builds.

Texts, credentials, addresses and labels below are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from verst.llm import (
    embedding_dedup,
    fingerprints,
    license_scan,
    links,
    minhash,
    mixing,
    packing,
    pii,
    secrets,
    token_store,
    toxicity,
)

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
DOCS = "doc_id long, text string, source string, digest string, size int, cell string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Null, empty, short, long and repeated texts, a null source, and columns
    that carry names the operators use themselves."""
    base = words(1, 300)
    near = [*base[:150], "changed", *base[151:]]
    texts = [None, "", " \n\t", "one", "one", "Two words", " ".join(base), " ".join(base), " ".join(near).upper(),
             " ".join(words(2, 300)), " ".join(words(3, 30_000)), "é 日本 😀 ﬁ"]
    rows = [(i * 10, t, None if i == 3 else f"s{i % 3}", "x", 7, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def shingles(text: str | None, n: int) -> frozenset:
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return frozenset(zip(*[w[i:] for i in range(n)])) if len(w) >= n else frozenset([tuple(w)] if w else [])


def brute_components(items: list, linked) -> list[int]:
    root = list(range(len(items)))
    for i in range(len(items)):
        for j in range(i):
            if linked(items[i], items[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return root


def test_components_of_long_chains(spark):
    rows = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (200, 200)]
    found = {r.id: r.component for r in links.connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100}


@pytest.mark.parametrize("n", [2, 5])
def test_near_duplicates_equal_brute_force(spark, odd_rows, n):
    rows = odd_rows.orderBy("doc_id").collect()
    sets = [shingles(r.text, n) for r in rows]
    want = brute_components(sets, lambda a, b: a and b and 100 * len(a & b) >= 80 * len(a | b))
    got = minhash.near_duplicates(odd_rows, n).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in got] == [
        (r.doc_id, len(s), rows[c].doc_id) for r, s, c in zip(rows, sets, want)
    ]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_large_group_of_near_copies_is_one_component(spark, monkeypatch):
    monkeypatch.setattr(minhash, "SIGNATURE_BLOCK", 16)
    monkeypatch.setattr(minhash, "SET_BLOCK", 16)
    base = words(4, 200)
    rows = [(i, " ".join([*base[:i], "x", *base[i + 1 :]])) for i in range(150)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_toxicity_learns_marked_words(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        text = rng.choices(words(6, 400), k=60) + (["Nastyword!", "vileword"] if toxic else [])
        rng.shuffle(text)
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([x for x in labels if x[0] >= 100] + [(500, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, known)
    assert 0 < len(model.buckets) < 200
    scored = dict(docs.select("doc_id", toxicity.toxicity(F.col("text"), model)).collect())
    assert [int(scored[i] >= 0.5) for i in range(100)] == [y for _, y in labels[:100]]
    empty = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity.toxicity(F.col("text"), model)).collect()
    assert empty[0] == empty[1] and 0 < empty[0][0] < 0.5
    assert toxicity.train(docs, known.limit(0)) is None


def test_toxicity_learns_a_stem_with_many_endings(spark):
    rng = random.Random(12)
    common, endings = words(6, 400), words(13, 3000)
    rows = []
    for i in range(600):
        forms = [f"schänd{e}" for e in rng.sample(endings, 4 if i % 6 == 0 else i % 6 == 1)]
        text = rng.choices(common, k=60) + forms
        rng.shuffle(text)
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(200, 600)], "doc_id long, toxic int")
    scored = dict(docs.select("doc_id", toxicity.toxicity(F.col("text"), toxicity.train(docs, known))).collect())
    assert [i for i in range(200) if scored[i] >= 0.5] == list(range(0, 200, 6))


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(40, 24))
    vectors = np.concatenate([centres, centres[:20] + rng.normal(size=(20, 24)) * 0.1, centres[:5], centres[:5] * 3])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 24, 0), (902, [float("nan")] * 24, 0), (903, [None] * 24, 0), (904, [], 0),
           (905, vectors[0].tolist(), None)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.arange(len(unit))[:, None] % 2 == np.arange(len(unit)) % 2)
    got = {r.vec_id: r for r in embedding_dedup.link_vectors(df).collect()}
    assert [got[i].n_links for i in range(len(unit))] == (linked.sum(axis=1) - 1).tolist()
    want = brute_components(range(len(unit)), lambda a, b: linked[a, b])
    assert [got[i].component_id for i in range(len(unit))] == want
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 906))


@pytest.mark.parametrize("key_bits", [8, 11])
@pytest.mark.parametrize("shared", [0.0, 1.0])
def test_links_near_the_threshold_are_found(spark, monkeypatch, key_bits, shared):
    monkeypatch.setattr(embedding_dedup, "LEAST_KEY_BITS", key_bits)
    rng = np.random.default_rng(11)
    mean = np.full(64, shared / 8)
    first = embedding_dedup.unit(rng.normal(size=(1500, 64)) / 8 + mean)
    aside = rng.normal(size=first.shape)
    aside = embedding_dedup.unit(aside - (aside * first).sum(axis=1)[:, None] * first)
    cosine = rng.uniform(0.9301, 0.95, 1500)[:, None]
    vectors = np.concatenate([first, cosine * first + np.sqrt(1 - cosine**2) * aside])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    got = embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert got.where("n_links > 0").count() >= 2998


def test_members_without_a_close_code_are_left_out():
    rng = np.random.default_rng(5)
    cell, side = np.sort(rng.integers(0, 40, 300)), rng.integers(1, 3, 300)
    side[cell % 2 == 0] = 0
    codes = rng.integers(0, 4, (300, 6)).astype(np.uint16)
    place, radius = cell % 3, np.full(300, 5)
    codes[np.arange(300), place] = cell
    want = np.zeros(300, bool)
    for i in range(300):
        for j in range(300):
            met = i != j and cell[i] == cell[j] and (side[i] == 0 or side[i] != side[j])
            odd = [int(a ^ b).bit_count() for a, b in zip(codes[i], codes[j])]
            want[i] |= met and sum(odd) <= 5 and odd.index(0) == place[i]
    assert 0 < want.sum() < 300
    assert (embedding_dedup.has_close_code(cell, side, place, radius, codes) == want).all()


def test_fingerprints_and_edited_neighbours(spark, odd_rows):
    rows = {r.doc_id: r.text or "" for r in odd_rows.collect()}
    order = sorted(rows, reverse=True)
    import hashlib

    got = {r.doc_id: r for r in fingerprints.compare_with_neighbours(odd_rows).collect()}
    assert len(got) == len(rows)
    for at, i in enumerate(order):
        text, other = rows[i], rows[order[(at + 1) % len(order)]]
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_edited <= 1
    assert got[60].fingerprint == got[70].fingerprint and got[70].near_next == 1
    prints = odd_rows.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f")).collect()
    assert all(got[r.doc_id].fingerprint == r.f for r in prints)


@pytest.mark.parametrize("n", [1, 5, 1024, 5000])
def test_token_segments_round_trip(n):
    ids = np.random.default_rng(n).zipf(1.3, n).clip(0, 50_256).astype(np.uint32)
    data = token_store.write_segment([3, 9], [n - 1, 1], ids)
    docs, sizes, back = token_store.read_segment(data)
    assert docs.tolist() == [3, 9] and sizes.tolist() == [n - 1, 1] and back.tolist() == ids.tolist()
    if n > token_store.LANES:
        with pytest.raises(ValueError):
            token_store.read_segment(data[:-3] + b"\x01\x02\x03")


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no vocabulary file")
def test_stored_tokens_equal_the_tokenizer(spark, odd_rows):
    from tokenizers import Tokenizer

    plain, at = Tokenizer.from_file(TOKENIZER), 0
    got = {r.doc_id: r for r in token_store.read_tokens(token_store.write_tokens(odd_rows, TOKENIZER)).collect()}
    for r in odd_rows.orderBy("doc_id").collect():
        ids = np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 2], np.uint32)
        assert (got[r.doc_id].start, bytes(got[r.doc_id].token_ids)) == (at, ids.tobytes())
        at += len(ids)


def test_encoder_splits_like_the_tokenizer():
    if not os.path.exists(TOKENIZER):
        pytest.skip("no vocabulary file")
    rng, encode = random.Random(8), token_store.Encoder(TOKENIZER)
    parts = ["a", "B", "é", "1", " ", " ", "\n", ".", ",", "'s", "\t", " ", "日本", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    assert [a.tobytes() for a in encode(pa.array(texts))] == encode.plain(texts)


def test_encoder_forgets_words_not_seen_lately(monkeypatch):
    if not os.path.exists(TOKENIZER):
        pytest.skip("no vocabulary file")
    monkeypatch.setattr(token_store, "REMEMBERED", 100)
    encode = token_store.Encoder(TOKENIZER)
    for first in [*range(0, 1000, 40), 0, 500]:
        texts = [f"word{i} often, word{i + 1}." for i in range(first, first + 40)]
        assert [a.tobytes() for a in encode(pa.array(texts))] == encode.plain(texts)
        assert len(encode.keys) <= 400


def test_mix_meets_targets(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(["w"] * rng.randint(0, 80)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    rows += [(1000 + i, None, "b") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    source = {i: s for i, _, s in rows}
    size = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in ("a", "b", "c", None)}
    weight, left, total, target = {"a": 3, "b": 1, "c": 2, None: 3}, set(size), 1.5 * sum(size.values()), {}
    while over := [s for s in left if total * weight[s] / sum(weight[x] for x in left) > 2 * size[s]]:
        for s in over:
            target[s] = 2 * size[s]
        left -= set(over)
        total = 1.5 * sum(size.values()) - sum(target.values())
    target |= {s: total * weight[s] / sum(weight[x] for x in left) for s in left}
    for s in size:
        own = [r for r in got if source[r.doc_id] == s]
        assert own[0].source_size == size[s] and own[0].target == pytest.approx(target[s])
        assert abs(sum(r.taken for r in own) - target[s]) <= 1
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    assert sorted(mixing.mix(docs.repartition(5)).collect()) == sorted(got)


def test_secrets_and_redaction(spark):
    text = 'é password: "hunter22" and token=ab, AKIA' + "A1" * 9 + " sum " + "0f" * 14 + " key xK9vQ2mZ7pLw4RtY8nBcQd getUserAccountNumberFromDatabase"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "plain words only"), (4, "-" * 60)], "doc_id long, text string")
    prose = spark.createDataFrame([(i, " ".join(words(i, 50)) + " the user account number from database") for i in range(20)], docs.schema)
    model = secrets.learn(secrets.labelled_samples(prose))
    found = secrets.find_secrets(docs, model).withColumn("clean", secrets.redacted(F.col("text"), F.col("secrets")))
    got = {r.doc_id: r for r in found.collect()}
    kinds = [text[m.start : m.end] for m in got[1].secrets]
    assert kinds == ['password: "hunter22', "AKIA" + "A1" * 9, "0f" * 14, "xK9vQ2mZ7pLw4RtY8nBcQd"]
    assert got[1].clean == 'é [secret]" and token=ab, [secret] sum [secret] key [secret] getUserAccountNumberFromDatabase'
    assert got[2].secrets == [] and got[2].clean is None and got[3].clean == "plain words only" and got[4].secrets == []


def test_license_spans_and_changed_words(spark):
    mit = next(t for t in open(license_scan.__file__.replace("license_scan.py", "licenses.txt")).read().split("== ") if t.startswith("MIT"))
    changed = mit[4:].replace("sublicense, ", "").replace("merge", "join")
    rows = [(1, "ü " + changed + " tail"), (2, "Released under the MIT license"), (3, None), (4, "under the license of none"), (5, "")]
    got = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license) for r in got] == [(1, "MIT"), (2, "MIT")]
    assert 0.95 < got[0].coverage < 1 and rows[0][1][got[0].start : got[0].end].startswith("Permission is hereby")
    assert got[1].coverage == 1 and (got[1].start, got[1].end) == (0, len(rows[1][1]))


@pytest.mark.parametrize("between", ["", "a: ", "one two three four: ", " ".join(words(14, 15)) + " "])
def test_every_repeat_of_a_license_notice_is_found(spark, between):
    notices = ["Licensed under the MIT License. ", "Licensed under the MIT License. ", "Licensed under the Other License. "] * 10
    text = "".join(between + n for n in notices)
    want = [(m.start(), m.end()) for m in re.finditer("Licensed under the MIT License", text)]
    got = license_scan.find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("start").collect()
    assert [(r.start, r.end) for r in got] == want and {r.license for r in got} == {"MIT"}


def test_packing_places_every_word_once(spark):
    rng = random.Random(10)
    sizes = [(i, rng.choice([0, 3, 100, 511, 700, 9000])) for i in range(300)]
    got = packing.pack(spark.createDataFrame(sizes, "doc_id long, size long")).collect()
    for i, n in sizes:
        own = sorted((r.first_word, r.n_words) for r in got if r.doc_id == i)
        assert sum(k for _, k in own) == n and all(a + k == b for (a, k), (b, _) in zip(own, own[1:]))
    held = {}
    for r in got:
        held.setdefault((r.sequence_id, r.sequence_length), []).append((r.offset, r.n_words))
    assert len({s for s, _ in held}) == len(held)
    for (_, length), parts in held.items():
        parts.sort()
        assert all(a + k == b for (a, k), (b, _) in zip(parts, parts[1:])) and sum(parts[-1]) <= length
        assert length == min(n for n in packing.LENGTHS if n >= sum(parts[-1]))
    assert sum(k for p in held.values() for _, k in p) > 0.95 * sum(n for _, n in held)


def test_surrogates_keep_form_and_never_meet():
    key = b"test"
    values = {pii.permute(v, 5000, key, "t") for v in range(5000)}
    assert values == set(range(5000))
    text = "Mr. John Carter <j.carter7@corp.example.com>, +1 (487) 555-7209. Carter paid 4111111111111111 from 10.0.0.7."
    new, found = pii.replace_entities(text, key)
    assert [f.split(":")[0] for f in found] == ["name", "email", "phone", "name", "card", "ip"]
    name = re.match(r"Mr\. (\w+) (\w+) <", new)
    assert name[1] in pii.GIVEN_NAMES[0].split() and f"{name[2]} paid" in new
    assert pii.luhn(re.search(r"paid (\d{16})", new)[1]) and not any(x in new for x in ("Carter", "487", "4111", "10.0.0.7"))
    woman = pii.replace_entities("Госпожа Анна Петрова", key)[0].split()
    assert woman[1] in pii.GIVEN_NAMES[3].split() and woman[2].endswith("ова")
    assert pii.replace_entities("On 2026-01-01 12:30 version 2.0 had 123456 rows", key)[1] == []


def test_pii_rows(spark, odd_rows):
    got = dict(pii.replace_personal_data(odd_rows, "test").select("doc_id", "text").collect())
    assert got == dict(odd_rows.select("doc_id", "text").collect())


@pytest.mark.parametrize("job", [
    lambda d: minhash.near_duplicates(d), lambda d: fingerprints.compare_with_neighbours(d), lambda d: mixing.mix(d),
    lambda d: license_scan.find_licenses(d), lambda d: packing.pack(packing.sized(d)), lambda d: pii.replace_personal_data(d, "k"),
    lambda d: secrets.find_secrets(d, secrets.learn(secrets.labelled_samples(d))),
    lambda d: token_store.read_tokens(token_store.write_tokens(d, TOKENIZER)),
    lambda d: embedding_dedup.link_vectors(d.selectExpr("doc_id vec_id", "array(1f) embedding", "1 label")),
], ids=["near_duplicates", "fingerprints", "mix", "licenses", "packing", "pii", "secrets", "tokens", "vectors"])
def test_empty_tables_give_empty_results(odd_rows, job):
    assert job(odd_rows.limit(0)).count() == 0


def test_crc_of_ids_decides_what_is_held_out(spark):
    got = spark.range(50).withColumnRenamed("id", "doc_id").select("doc_id", toxicity.held_out()).collect()
    assert all(h == (zlib.crc32(str(i).encode()) % 5 == 0) for i, h in got)


@pytest.fixture(scope="module")
def repeated_rows(spark):
    """Ids that repeat with the same and with other texts, and rows without an id."""
    base = words(5, 60)
    texts = [(1, base), (1, base), (1, words(6, 60)), (None, base), (None, words(7, 60)), (None, None), (2, base[:59]), (3, [])]
    rows = [(i, None if t is None else " ".join(t), "s", "x", 7, "y") for i, t in texts]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_near_duplicates_with_repeated_and_missing_ids(repeated_rows):
    got = sorted(map(tuple, minhash.near_duplicates(repeated_rows).collect()), key=str)
    assert got == sorted([(1, 56, 1, True)] * 3 + [(None, 56, 1, None), (None, 56, None, None), (None, 0, None, None),
                          (2, 55, 1, False), (3, 0, 3, True)], key=str)


def test_tokens_with_repeated_and_missing_ids(repeated_rows, monkeypatch):
    monkeypatch.setattr(token_store, "SEGMENT_IDS", 100)
    got = sorted(token_store.read_tokens(token_store.write_tokens(repeated_rows, TOKENIZER)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None] * 3 + [1] * 3 + [2, 3]
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got[:-1]]).tolist()


@pytest.mark.parametrize("job", [
    lambda d: fingerprints.compare_with_neighbours(d), lambda d: mixing.mix(d), lambda d: pii.replace_personal_data(d, "k"),
    lambda d: secrets.find_secrets(d, secrets.learn(secrets.labelled_samples(d))),
    lambda d: embedding_dedup.link_vectors(d.selectExpr("doc_id vec_id", "array(1f, float(length(text))) embedding", "1 label")),
], ids=["fingerprints", "mix", "pii", "secrets", "vectors"])
def test_repeated_and_missing_ids_keep_their_rows(repeated_rows, job):
    assert sorted(map(str, (r[0] for r in job(repeated_rows).collect()))) == ["1"] * 3 + ["2", "3"] + ["None"] * 3


def test_packing_spreads_a_repeated_document(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    sizes = spark.createDataFrame([(1, 300)] * 1000 + [(None, 5)], "doc_id long, size long")
    got = packing.pack(sizes).collect()
    groups = {r.sequence_id >> 32 for r in got}
    assert len(got) == 1001 and len(groups) == 11 and sum(r.n_words for r in got) == 300_005
