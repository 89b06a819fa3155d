"""Image jobs over ``photos`` (decoded images) and ``face_boxes`` (detector
output: faces in image pixels, eyes relative to their face)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verst.operators import matrix, pixels
from verst.sources.tables import read_table
from verst.storage import job_path, write_version


def photos(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "photos", "photo_id", "image")


def boxes(spark: SparkSession, root: str) -> DataFrame:
    return pixels.distinct_boxes(
        read_table(spark, root, "face_boxes", "box_id", "photo_id", "parent_id", "kind", "x", "y", "w", "h")
    )


def decode_photo_pixels(spark: SparkSession, root: str) -> DataFrame:
    """One row per pixel; photos whose data is cut short are listed in a
    quarantine table."""
    pics = photos(spark, root)
    pixels.cut_short(pics).write.mode("overwrite").parquet(job_path(spark, root, "photos_cut_short"))
    return pixels.decode_pixels(pics)


def grayscale_pixels(spark: SparkSession, root: str) -> DataFrame:
    return pixels.grayscale(decode_photo_pixels(spark, root))


def background_alpha_mask(spark: SparkSession, root: str) -> DataFrame:
    return pixels.background_mask(decode_photo_pixels(spark, root), 250)


def crop_face_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Pixels of every face box, in box coordinates."""
    faces = boxes(spark, root).filter(F.col("kind") == "face")
    return pixels.crop(photos(spark, root), faces)


def absolute_eye_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Eye boxes converted from face-relative to image coordinates."""
    b = boxes(spark, root)
    eyes = b.filter(F.col("kind") == "eye")
    faces = b.filter(F.col("kind") == "face")
    return pixels.absolute_boxes(eyes, faces)


def photo_low_rank_approximation(spark: SparkSession, root: str) -> DataFrame:
    """Grey version of every photo rebuilt from its 100, 50, 25, 20 and 10
    largest singular values. Each image is factored once for all ranks; the
    factors are saved and the singular values written as a table."""
    pics = photos(spark, root)
    factors = spark.read.parquet(write_version(pixels.grey_factors(pics), job_path(spark, root, "photo_factors")))
    factors.select("photo_id", F.posexplode("sigma").alias("pos", "sigma")).write.mode("overwrite").parquet(
        job_path(spark, root, "photo_singular_values")
    )
    return pixels.grey_low_rank(pics, factors, matrix.LOW_RANKS)


def detect_faces_and_eyes(spark: SparkSession, root: str) -> DataFrame:
    """Face boxes in every photo and eye boxes within each face."""
    return pixels.detect_regions(photos(spark, root))
