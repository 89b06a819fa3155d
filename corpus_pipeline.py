"""From raw documents to packed training sequences.

Each stage reads what the one before it kept and is written as Parquet: texts
that score as toxic go, one document of each near-duplicate group stays,
secrets are masked, sources are brought to their target weights, and the rest
is packed into sequences. All stages but the last return the columns of
``documents``. Rows may repeat an id or have none: stages tell documents apart by
id and text together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from verst.llm import minhash, mixing, packing, secrets, toxicity
from verst.llm.links import may_be_in, saved
from verst.sources.tables import read_table
from verst.storage import shared_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below 0.5; the model learns from the table ``labels``."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def content_id() -> Column:
    """A number that only rows with the same id and text share."""
    return F.xxhash64("doc_id", "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group alike in 80% of its five-word shingles.

    Only documents that go or repeat, and few others, are shuffled.
    """
    found = minhash.near_duplicates(docs.select(content_id().alias("doc_id"), "text")).where("n_shingles > 0")
    rows = found.groupBy(F.col("doc_id").alias("_content")).agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
    members = saved(rows.where("not kept or n > 1").drop("n"))
    keyed = docs.withColumn("_content", content_id())
    listed = may_be_in(members.select("_content"), "_content")
    checked = keyed.where(listed).join(members, "_content", "left_anti")
    first = keyed.where(listed).join(members.where("kept"), "_content", "left_semi").dropDuplicates(["_content"])
    return keyed.where(~listed).union(checked.select(keyed.columns)).union(first.select(keyed.columns)).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret; documents without one stay as they are."""
    found = secrets.find_secrets(docs, secrets.learn(secrets.labelled_samples(docs)))
    clean = found.withColumn("text", secrets.redacted(F.col("text"), F.col("secrets")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return clean.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come to their targets."""
    mixed = mixing.mix(docs.select(content_id().alias("doc_id"), "text", "source"))
    # Rows alike in id and text share their copies evenly.
    shares = mixed.groupBy(F.col("doc_id").alias("_content")).agg(
        F.avg(F.when(F.col("size") == 0, 1).otherwise(F.col("copies"))).alias("_share")
    ).where("_share > 0")
    keyed = docs.withColumn("_content", content_id()).join(shares, "_content")
    copies = F.floor("_share") + (F.rand(1) < F.col("_share") - F.floor("_share")).cast("int")
    return keyed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int")))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents, repeats included, into training sequences; each piece carries its own text."""
    keyed = docs.select(content_id().alias("_content"), "doc_id", "text")
    packed = packing.pack(packing.sized(keyed.select(F.col("_content").alias("doc_id"), "text")))
    texts = keyed.dropDuplicates(["_content"]).select("_content", "doc_id", F.posexplode(packing.cut(F.col("text"))).alias("_piece", "text"))
    texts = texts.withColumn("first_word", F.col("_piece").cast("long") * max(packing.LENGTHS)).drop("_piece")
    return packed.withColumnRenamed("doc_id", "_content").join(texts, ["_content", "first_word"]).select(
        "doc_id", "first_word", "n_words", "sequence_id", "offset", "sequence_length", "text"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's rows."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_root(spark)}/verst/pipeline/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
