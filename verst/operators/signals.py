"""Energy-based voice activity detection over sampled signals stored as
``(signal_id, idx, amp, sr)``, one row per sample.

Frames are tumbling windows of ``floor(frame_length * sr)`` samples. The
samples are shuffled once, by ``(signal_id, frame)``: repeated deliveries of a
sample meet in the same task and are dropped there, and the frame aggregate
runs in place with no second shuffle. There are as many tasks as the number of
samples needs. A very long recording spreads over many frames, so it never
lands in one task. Per-recording scaling needs
only the minimum and maximum frame energy, a one-row-per-recording aggregate
joined back to the frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verst.operators.dealing import deal
from verst.storage import materialize

FRAME_SECONDS = 0.03
THRESHOLD = 0.01
#: Frames in which runs are found by one task.
RUN_CHUNK = 4096


def frame_size(frame_length: float) -> F.Column:
    """Samples per frame: the double product truncated (0.03 s at 22050 Hz
    is 661)."""
    return F.floor(F.lit(float(frame_length)) * F.col("sr")).cast("long")


def framed_samples(samples: DataFrame, frame_length: float = FRAME_SECONDS, repeated: bool = True) -> DataFrame:
    """Samples with their ``frame`` and its full size ``_size``. Where samples
    can be ``repeated``, those of a frame meet in one task and each is kept once."""
    size = frame_size(frame_length)
    framed = samples.select(
        "signal_id", "idx", F.col("amp").cast("double").alias("amp"), "sr", size.alias("_size")
    ).filter(F.col("_size") > 0)
    framed = framed.withColumn("frame", F.floor(F.col("idx") / F.col("_size")).cast("long"))
    if repeated:
        framed = deal(framed, "signal_id", "frame", rows=samples.count()).dropDuplicates(["signal_id", "frame", "idx"])
    return framed


def frame_energy(samples: DataFrame, frame_length: float = FRAME_SECONDS, repeated: bool = True) -> DataFrame:
    """Mean absolute amplitude of every full frame: ``(signal_id, frame, sr,
    energy_raw)``. A partial tail frame is dropped; each sample counts once.
    Where no sample can be ``repeated``, frames are summed up before the shuffle."""
    return (
        framed_samples(samples, frame_length, repeated)
        .groupBy("signal_id", "frame")
        .agg(
            F.count("*").alias("_n"),
            F.first("_size").alias("_size"),
            F.first("sr").alias("sr"),
            F.avg(F.abs("amp")).alias("energy_raw"),
        )
        .filter(F.col("_n") == F.col("_size"))
        .select("signal_id", "frame", "sr", "energy_raw")
    )


def minmax_scale(frames: DataFrame, col: str = "energy_raw", out: str = "energy", by: str = "signal_id") -> DataFrame:
    """``(x - min) / (max - min)`` over each ``by`` group; null when the group
    is constant."""
    bounds = frames.groupBy(by).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    scaled = F.when(
        F.col("_hi") > F.col("_lo"), (F.col(col) - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
    )
    return frames.join(bounds, by).withColumn(out, scaled).drop("_lo", "_hi")


def detect_activity(
    samples: DataFrame, frame_length: float = FRAME_SECONDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Per frame: raw and scaled energy and a 0/1 speech label (1 when the
    scaled energy is strictly above ``threshold``; null energy gives 0)."""
    return label_speech(frame_energy(samples, frame_length), threshold)


def label_speech(frames: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Scaled energy and speech label of frames with their raw energy."""
    label = F.when(F.col("energy") > F.lit(threshold), 1).otherwise(0)
    return minmax_scale(frames).select("signal_id", "frame", "energy_raw", "energy", label.alias("label"))


def merge_frames(frames: DataFrame) -> DataFrame:
    """Longest runs of consecutive frames among the distinct ``(signal_id, frame)``,
    as ``(signal_id, first, last)``.

    Runs are found within chunks of ``RUN_CHUNK`` frames. Only those that touch
    the edge of a chunk, two per chunk at most, are joined over the whole
    recording, so an endless one spreads over many tasks.
    """
    chunk = F.floor(F.col("frame") / RUN_CHUNK)
    place = F.row_number().over(Window.partitionBy("signal_id", "_chunk").orderBy("frame"))
    runs = (
        frames.select("signal_id", "frame", chunk.alias("_chunk"))
        .withColumn("_run", F.col("frame") - place)
        .groupBy("signal_id", "_chunk", "_run")
        .agg(F.min("frame").alias("first"), F.max("frame").alias("last"))
    )
    at_edge = (F.pmod("first", F.lit(RUN_CHUNK)) == 0) | (F.pmod("last", F.lit(RUN_CHUNK)) == RUN_CHUNK - 1)
    runs = runs.withColumn("_edge", at_edge)
    recording = Window.partitionBy("signal_id").orderBy("first")
    starts = F.coalesce(F.col("first") > F.lag("last").over(recording) + 1, F.lit(True))
    joined = (
        runs.filter("_edge")
        .withColumn("_starts", starts.cast("long"))
        .withColumn("_run", F.sum("_starts").over(recording))
        .groupBy("signal_id", "_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return runs.filter("not _edge").select("signal_id", "first", "last").union(joined.select("signal_id", "first", "last"))


def find_speech(
    samples: DataFrame, frame_length: float = FRAME_SECONDS, threshold: float = THRESHOLD, repeated: bool = True
) -> DataFrame:
    """Stretches of speech: one row per longest run of frames labelled 1, with
    its first sample, the one after its last, and both in seconds."""
    scaled = minmax_scale(frame_energy(samples, frame_length, repeated))
    speech = materialize(scaled.filter(F.col("energy") > F.lit(threshold)).select("signal_id", "frame", "sr"))
    rates = speech.groupBy("signal_id").agg(F.first("sr").alias("sr"))
    start, end = F.col("first") * frame_size(frame_length), (F.col("last") + 1) * frame_size(frame_length)
    return merge_frames(speech).join(rates, "signal_id").select(
        "signal_id", start.alias("start_sample"), end.alias("end_sample"),
        (start / F.col("sr")).alias("start_s"), (end / F.col("sr")).alias("end_s"),
    )


def active_share(scaled: DataFrame, thresholds: tuple[float, ...]) -> DataFrame:
    """Frames, speech frames and their share per recording and threshold."""
    counts = scaled.groupBy("signal_id").agg(
        F.count("*").alias("n_frames"),
        *[F.count_if(F.col("energy") > F.lit(t)).alias(f"_a{i}") for i, t in enumerate(thresholds)],
    )
    per_threshold = F.explode(
        F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_a{i}").alias("n_active")) for i, t in enumerate(thresholds)])
    )
    return counts.select("signal_id", "n_frames", per_threshold.alias("_t")).select(
        "signal_id",
        "_t.threshold",
        "n_frames",
        F.col("_t.n_active").cast("bigint").alias("n_active"),
        (F.col("_t.n_active") / F.col("n_frames")).alias("share"),
    )
