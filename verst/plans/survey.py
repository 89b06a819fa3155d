"""Survey jobs over ``survey_choice`` (multiple-choice answers) and
``survey_free`` (free-text answers of some respondents), both keyed by
``row_id``; row 0 of each holds question text.

The cleaning chain: patch choice cells with non-missing free text of the same
respondent and column, take the question row off as a dictionary, cast
durations (invalid ones are quarantined), then drop respondents faster than
two minutes or slower than the upper IQR fence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verst.functions.strings import null_if_missing
from verst.operators import cleaning
from verst.sources.csv_files import read_numbered_csv, write_dictionary, write_table
from verst.sources.tables import read_table
from verst.storage import job_path

GENDER_FREE_TEXT = "q1_other_text"
GENDER_COLUMNS = ("q1", "q1_other_text")
COUNTRY = "q3"
AGE_BAND = "q2"
DURATION = "duration"
TWO_MINUTES = 120


def _blanked(df: DataFrame) -> DataFrame:
    return cleaning.blank_missing(df, [c for c in df.columns if c != "row_id"])


def read_choices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "survey_choice")


def read_free_text(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "survey_free")


def patch_survey_choices(spark: SparkSession, root: str) -> DataFrame:
    """Every choice row with missing markers as null and shared columns
    overwritten by the respondent's non-missing free text."""
    choice = _blanked(read_choices(spark, root))
    free = _blanked(read_free_text(spark, root))
    return cleaning.update(choice, free, "row_id")


def question_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Column to question text from the patched question row; also written
    as one JSON object."""
    dictionary = cleaning.question_dictionary(patch_survey_choices(spark, root))
    write_dictionary(dictionary, job_path(spark, root, "question_dictionary"))
    return dictionary


def _durations(spark: SparkSession, root: str) -> DataFrame:
    respondents = cleaning.drop_question_row(read_choices(spark, root))
    return cleaning.validate_integers(
        respondents.withColumnRenamed(DURATION, "duration_raw"), "duration_raw", DURATION
    )


def validate_durations(spark: SparkSession, root: str) -> DataFrame:
    """Raw duration text, its integer value and validity per respondent;
    invalid rows are written to a quarantine table."""
    checked = _durations(spark, root).select("row_id", "duration_raw", DURATION, "valid")
    checked.filter(~F.col("valid")).write.mode("overwrite").parquet(
        job_path(spark, root, "duration_quarantine")
    )
    return checked


def _valid_durations(spark: SparkSession, root: str) -> DataFrame:
    return _durations(spark, root).filter(F.col("valid"))


def duration_iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.iqr_fences(_valid_durations(spark, root), DURATION)


def approx_duration_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.approx_quartiles(_valid_durations(spark, root), DURATION)


def _cleaned(spark: SparkSession, root: str, write: bool) -> DataFrame:
    folder = job_path(spark, root, "survey") if write else None
    return clean_patched(patch_survey_choices(spark, root), folder)


def clean_patched(patched: DataFrame, folder: str | None = None, written_id: str = "row_id") -> DataFrame:
    """Respondents of a patched table (question row included) with a valid
    duration within the limits. With ``folder``, the cleaned table (CSV, its
    key named ``written_id``), the question dictionary (JSON) and the rows with
    an invalid duration are written below it."""
    answers = [c for c in patched.columns if c not in ("row_id", DURATION)]
    respondents = cleaning.drop_question_row(patched)
    checked = cleaning.validate_integers(
        respondents.withColumnRenamed(DURATION, "duration_raw"), "duration_raw", DURATION
    )
    valid = checked.filter(F.col("valid"))
    kept = cleaning.filter_outliers(valid, DURATION, floor=TWO_MINUTES).select("row_id", DURATION, *answers)
    if folder:
        write_dictionary(cleaning.question_dictionary(patched), f"{folder}/question_dictionary")
        checked.filter(~F.col("valid")).drop("valid", DURATION).write.mode("overwrite").parquet(f"{folder}/quarantine")
        write_table(kept.withColumnRenamed("row_id", written_id), f"{folder}/cleaned", written_id)
    return kept


def clean_csv_files(spark: SparkSession, choice_path: str, free_path: str, folder: str) -> DataFrame:
    """Clean a survey kept in two CSV files without ids, whose lines belong
    together by position: multiple-choice answers, and free text that
    patches them. Line 0 below the header holds the questions. Results are
    as in ``clean_survey_responses`` with ``position`` for ``row_id``, and are
    written below ``folder``."""
    choice, free = (read_numbered_csv(spark, path) for path in (choice_path, free_path))
    kept = clean_patched(cleaning.update(choice, free, "row_id"), folder, "position")
    return kept.withColumnRenamed("row_id", "position")


def clean_survey_responses(spark: SparkSession, root: str) -> DataFrame:
    """Patched respondents with an integer duration strictly between two
    minutes and the upper fence; writes the cleaned table (CSV, row_id first),
    the question dictionary (JSON) and the quarantined rows."""
    return _cleaned(spark, root, write=True)


def survey_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns (other than row_id) at each cleaning stage."""
    choice, free = read_choices(spark, root), read_free_text(spark, root)
    responses = cleaning.drop_question_row(patch_survey_choices(spark, root))
    cleaned = _cleaned(spark, root, write=False)
    stages = [("choice", choice), ("free", free), ("responses", responses), ("cleaned", cleaned)]
    parts = [cleaning.shape(df).select(F.lit(name).alias("stage"), "n_rows", "n_columns") for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def survey_common_columns(spark: SparkSession, root: str) -> DataFrame:
    """Column names found in both survey tables, with their number."""
    shared = cleaning.common_columns(read_choices(spark, root), read_free_text(spark, root))
    return spark.createDataFrame([(c, len(shared)) for c in shared], "column string, n_common int")


def _gender_sources(spark: SparkSession, root: str) -> list[tuple[str, DataFrame]]:
    choice = _blanked(read_choices(spark, root).select("row_id", GENDER_FREE_TEXT))
    free = _blanked(read_free_text(spark, root).select("row_id", GENDER_FREE_TEXT))
    patched = patch_survey_choices(spark, root).select("row_id", GENDER_FREE_TEXT)
    return [("choice", choice), ("free", free), ("patched", patched)]


def answer_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw frequencies of the free-text gender column in each source."""
    parts = [
        cleaning.value_counts(df, GENDER_FREE_TEXT).select(F.lit(name).alias("source"), "value", "n")
        for name, df in _gender_sources(spark, root)
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def answer_distinct_count(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        cleaning.distinct_count(df, GENDER_FREE_TEXT).select(F.lit(name).alias("source"), "n_distinct")
        for name, df in _gender_sources(spark, root)
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def profile_answer_columns(spark: SparkSession, root: str) -> DataFrame:
    """Value frequencies of every column of the patched respondents."""
    return cleaning.profile_columns(cleaning.drop_question_row(patch_survey_choices(spark, root)))


def top_gender_answers(spark: SparkSession, root: str) -> DataFrame:
    """Normalised gender answers of the cleaned survey, per column."""
    return cleaning.answer_counts(_cleaned(spark, root, write=False), GENDER_COLUMNS)


def top_gender_answers_merged(spark: SparkSession, root: str) -> DataFrame:
    """The six commonest normalised gender answers over both columns."""
    return cleaning.top_values(top_gender_answers(spark, root), k=6, merge=True)


def _respondents_with_duration(spark: SparkSession, root: str, group: str) -> DataFrame:
    return _valid_durations(spark, root).select(
        "row_id", null_if_missing(F.col(group)).alias(group), DURATION
    )


def duration_outliers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Respondents kept by their own country's fences and the two-minute floor."""
    rows = _respondents_with_duration(spark, root, COUNTRY)
    return cleaning.filter_outliers(rows, DURATION, floor=TWO_MINUTES, by=[COUNTRY]).select(
        "row_id", COUNTRY, DURATION
    )


def duration_box_summary(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of durations per age band."""
    rows = _respondents_with_duration(spark, root, AGE_BAND)
    return cleaning.box_summary(rows, DURATION, by=[AGE_BAND]).withColumnRenamed(AGE_BAND, "band")
