"""CSV and JSON files of survey tables.

CSV is read with every column as a string (the question row would break any
type inference) and written with a header and doubled quotes. Missing-value
markers are applied after the scan, since the CSV reader knows only one null
spelling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verst.functions.strings import MISSING_MARKERS, null_if_missing
from verst.storage import materialize


def read_csv_table(
    spark: SparkSession, path: str, id_col: str = "row_id", na_values: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Read a CSV table with a header, all columns as strings.

    When the file has an ``id_col`` column it is cast to a long key; missing
    markers in the other columns become null.
    """
    df = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )
    markers = set(na_values)
    cols = []
    for c in df.columns:
        if c == id_col:
            cols.append(F.col(c).cast("long").alias(c))
        elif markers == set(MISSING_MARKERS):
            cols.append(null_if_missing(F.col(c)).alias(c))
        else:
            cols.append(F.when(~F.col(c).isin(*markers), F.col(c)).alias(c))
    return df.select(*cols)


def read_numbered_csv(spark: SparkSession, path: str, id_col: str = "row_id") -> DataFrame:
    """Read a CSV table that has no id column; ``id_col`` is each row's place
    below the header, from 0.

    ``path`` is a file, or a folder with a table in several files, each with
    the header, that follow each other by name. Quoted cells may hold line
    breaks, so a file is read by one task, which numbers its rows; the row
    counts of the files before it are then added.
    """
    read = read_csv_table(spark, path, id_col)
    rows = materialize(
        read.select(F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_at"), "*")
    )
    files = rows.groupBy("_file").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = files.select("_file", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.join(starts, "_file").select((F.col("_at") + F.col("_shift")).alias(id_col), *read.columns)


def write_table(df: DataFrame, path: str, id_col: str = "row_id") -> None:
    """Write CSV with a header, ``id_col`` first, replacing what is at ``path``."""
    ordered = [id_col] + [c for c in df.columns if c != id_col]
    (
        df.select(*ordered)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_dictionary(dictionary: DataFrame, path: str) -> None:
    """Write ``(column, question)`` rows as one JSON object in one text file."""
    entries = F.collect_list(F.struct("column", "question"))
    one = dictionary.agg(F.to_json(F.map_from_entries(entries)).alias("value"))
    one.write.mode("overwrite").text(path)
