"""Readers for raw files: whole texts, word lists, image folders and WAV
recordings, producing the tables the operators take.

Files are read by the tasks that hold them; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verst.operators.text import clean_word_list
from verst.sources.wav import WavSamples


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``(doc_id, path, text)``; CRLF line ends become LF.
    ``doc_id`` is derived from the file path, so it is stable across runs."""
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("path"), F.col("value").alias("text")
    )
    return files.select(
        F.xxhash64("path").alias("doc_id"), "path", F.regexp_replace("text", "\r\n", "\n").alias("text")
    )


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """One entry per line, stripped, without empties or repeats (not
    case-folded). Files are read whole and cut at line feeds, so a byte-order
    mark stays on the first entry, as the line reader would drop it."""
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.explode(F.split("value", "\n", -1)).alias("word"))
    return clean_word_list(lines)


def read_images(spark: SparkSession, path: str) -> DataFrame:
    """Images of a folder in Spark's image layout as ``(photo_id, image)``;
    ``photo_id`` is derived from the file's origin path."""
    images = spark.read.format("image").option("dropInvalid", False).load(path)
    return images.select(F.xxhash64("image.origin").alias("photo_id"), "image")


def read_samples(spark: SparkSession, path: str, signal_id: Column | None = None) -> DataFrame:
    """PCM WAV recordings of 8 to 32 bits as mono samples ``(signal_id, idx,
    amp, sr)`` at their own rate; channels are averaged and amplitudes scaled to
    [-1, 1). ``signal_id`` is an expression over the column ``path``, by default
    a hash of it. Long recordings are read by several tasks."""
    spark.dataSource.register(WavSamples)
    samples = spark.read.format("wav_samples").load(path)
    named = F.xxhash64("path") if signal_id is None else signal_id
    return samples.select(named.alias("signal_id"), "idx", "amp", "sr")
