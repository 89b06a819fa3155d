"""Where jobs keep the tables they write.

Jobs that persist an index, a quarantine table or streaming state write under
one shared folder taken from the session: ``spark.checkpoint.dir`` when the
cluster names one, else the SQL warehouse folder. Nothing is written to a
machine-local temporary folder, so any executor can read what another wrote.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verst import __version__

POINTER = "_current"


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for job output and lineage cuts."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def job_path(spark: SparkSession, input_root: str, name: str) -> str:
    """A stable folder for table ``name`` derived from the input folder.

    Output of jobs over different inputs never collides because the input
    folder is part of the path (as a short digest). The library version is
    part of it too: streaming state and saved tables of one version are
    never resumed by another whose jobs may differ.
    """
    digest = hashlib.sha1(input_root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/verst/{__version__}/{digest}/{name}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Name a checkpoint folder only when the session has none (tests)."""
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get(
        "spark.checkpoint.dir", None
    ):
        spark.sparkContext.setCheckpointDir(fallback)


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version of the table at ``path`` and make it the
    current one; return the version's folder.

    A rebuild never appends to, or deletes under, an earlier version, so a
    reader still scanning the previous version is not disturbed.
    """
    version = f"{path}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("overwrite").parquet(version)
    spark = df.sparkSession
    spark.createDataFrame([(version,)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{path}/{POINTER}"
    )
    return version


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table written with ``write_version``."""
    version = spark.read.text(f"{path}/{POINTER}").first()[0]
    return spark.read.parquet(version)


def read_saved(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of a table, or None when none was ever finished."""
    try:
        pointer = spark.read.text(f"{path}/{POINTER}").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return None if pointer is None else spark.read.parquet(pointer[0])


def input_files(spark: SparkSession, root: str, *names: str) -> DataFrame:
    """Path, length and modification time of every file of the named input
    tables. File contents are not read."""
    paths = [f"{root.rstrip('/')}/{name}.parquet" for name in names]
    return spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")


def input_digest(spark: SparkSession, root: str, *names: str) -> str:
    """A short name for the present state of the input tables: it changes
    whenever one of their files is added, removed or replaced."""
    file_hash = F.xxhash64("path", "length", "modificationTime")
    n, mixed = input_files(spark, root, *names).agg(F.count("*"), F.bit_xor(file_hash)).first()
    return f"{n}-{(mixed or 0) % 2**64:016x}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, so every later use reads the
    same rows even if tasks are retried: a reliable checkpoint into the
    session's checkpoint folder, or, when the session names none, a table
    written under the shared folder."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return spark.read.parquet(write_version(df, f"{shared_root(spark)}/verst/materialized"))
