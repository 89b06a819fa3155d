"""Voice activity jobs over ``signal_samples`` (decoded mono audio, one row
per sample; repeated chunks are possible)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verst.operators import signals
from verst.sources.files import read_samples
from verst.sources.tables import read_table

# The two thresholds the activity share is reported at.
SHARE_THRESHOLDS = (0.01, 0.04)


def samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "signal_samples", "signal_id", "idx", "amp", "sr")


def voice_activity_detection(spark: SparkSession, root: str) -> DataFrame:
    """Scaled energy and speech label of every 30 ms frame of every recording."""
    return signals.detect_activity(samples(spark, root), 0.03, 0.01)


def active_frame_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of speech frames per recording at thresholds 0.01 and 0.04."""
    scaled = signals.minmax_scale(signals.frame_energy(samples(spark, root), 0.03))
    return signals.active_share(scaled, SHARE_THRESHOLDS)


def find_speech_in_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of speech in a folder of WAV recordings named ``<signal_id>.wav``."""
    named = F.regexp_extract("path", r"([0-9]+)\.[^./]*$", 1).cast("long")
    return signals.find_speech(read_samples(spark, folder, named), 0.03, 0.01, repeated=False)
