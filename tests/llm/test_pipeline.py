"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_run_to_the_end(spark, small_root, scratch):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    columns, seen = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, small_root).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        seen.append(docs.count())
        assert name == "packing" or docs.columns == columns
    assert seen[0] > seen[1] > 0 and seen[1] >= seen[2] == seen[3] and seen[5] > 0


def test_repeated_and_missing_ids(spark, scratch):
    text = [" ".join(f"w{i * k % 997}" for i in range(80)) for k in range(1, 8)]
    rows = [(1, text[0]), (1, text[0]), (1, text[1]), (None, text[2]), (None, text[3]), (4, text[3]), (5, text[4]),
            (5, text[5]), (6, ""), (6, ""), (7, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert sorted(r.text or "" for r in kept.collect()) == sorted([*text[:6], "", "", ""])
    words = sum(len((r.text or "").split()) for r in corpus_pipeline.mix_sources(spark, docs, scratch).collect())
    assert abs(words - 1.5 * 8 * 80) <= 160


def test_packed_pieces_carry_the_masked_text(spark, scratch):
    # The password is made up for the test.
    long = " ".join(f"é{i}" for i in range(9000))
    rows = [(1, 'first  password: "hunter22" end'), (1, "other text"), (1, "other text"), (None, "no id"), (2, long), (3, None), (4, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = corpus_pipeline.mask_secrets(spark, docs, scratch)
    got = corpus_pipeline.pack_sequences(spark, masked, scratch).orderBy("first_word").collect()
    assert all(len(r.text.split()) == r.n_words for r in got)
    assert sorted(r.text for r in got if r.doc_id == 1) == ['first  [secret]" end', "other text", "other text"]
    assert [r.text for r in got if r.doc_id is None] == ["no id"]
    assert " ".join(r.text for r in got if r.doc_id == 2) == long and len(got) == 7
