from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest

from sqlcheck import assert_matches_sql
from verst.operators import cleaning
from verst.plans import survey as jobs
from verst.plans.survey_sql import SURVEY_SQL
from verst.sources.csv_files import read_csv_table


def test_distinct_count_counts_null_once(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "v string")
    assert cleaning.distinct_count(df, "v").first().n_distinct == 2


def test_update_overwrites_only_with_non_null(spark):
    base = spark.createDataFrame([(1, "a", "k"), (2, "b", "k"), (3, None, "k")], "row_id long, v string, w string")
    patch = spark.createDataFrame([(1, None, "p"), (2, "x", "p"), (3, "y", "p"), (4, "z", "p")], "row_id long, v string, other string")
    got = sorted(tuple(r) for r in cleaning.update(base, patch).collect())
    assert got == [(1, "a", "k"), (2, "x", "k"), (3, "y", "k")]
    twice = sorted(tuple(r) for r in cleaning.update(cleaning.update(base, patch), patch).collect())
    assert twice == got


def test_quartiles_fences_filter_and_box(spark):
    values = [100, 120, 300, 400, 500, 600, 700, 800, 5000]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "row_id long, d long")
    f = cleaning.iqr_fences(df, "d").first()
    assert (f.q1, f.q3, f.lower, f.upper) == (300, 700, -300, 1300)
    kept = sorted(r.d for r in cleaning.filter_outliers(df, "d", floor=120).collect())
    assert kept == [300, 400, 500, 600, 700, 800]
    box = cleaning.box_summary(df, "d").first()
    assert (box.lower_whisker, box.upper_whisker, box.n_outliers, box.median) == (100, 800, 1, 500)


def test_grouped_fences_use_each_groups_values(spark):
    rows = [(i, "a", v) for i, v in enumerate([100, 120, 300, 400, 500, 600, 700, 800, 5000])]
    rows += [(100 + i, None, v) for i, v in enumerate([10, 20, 30, 40])]
    df = spark.createDataFrame(rows, "row_id long, g string, d long")
    kept = cleaning.filter_outliers(df, "d", floor=None, by=["g"])
    assert sorted((r.g or "", r.d) for r in kept.collect()) == sorted(
        [("a", v) for v in [100, 120, 300, 400, 500, 600, 700, 800]] + [("", v) for v in [10, 20, 30, 40]]
    )


def test_normalised_answers_split_and_merged(spark):
    # Answers made up for the test.
    df = spark.createDataFrame([("Male", " MALE "), ("Male", "r2d2"), ("Female", None)], "q1 string, q1_other_text string")
    counts = cleaning.answer_counts(df, ["q1", "q1_other_text"])
    assert sorted(tuple(r) for r in counts.collect()) == [
        ("q1", "female", 1), ("q1", "male", 2), ("q1_other_text", "male", 1)
    ]
    merged = cleaning.top_values(counts, k=6, merge=True).collect()
    assert [(r.rank, r.value, r.n) for r in merged] == [(1, "male", 3), (2, "female", 1)]


def test_unicode_digits_are_dropped_but_other_numerals_stay(spark):
    # Answers made up for the test: Arabic-Indic three, Roman numeral two.
    df = spark.createDataFrame([("٣ unicorns",), ("ⅱ",), ("42",)], "q1 string")
    got = [r.value for r in cleaning.answer_counts(df, ["q1"]).collect()]
    assert got == ["ⅱ"]


def test_integer_validation(spark):
    df = spark.createDataFrame([(" 309 ",), ("1234.0",), ("12m30s",), ("NA",), ("",), (None,), ("-5",), ("+7",)], "t string")
    got = [r.x for r in cleaning.validate_integers(df, "t", "x").collect()]
    assert got == [309, None, None, None, None, None, -5, 7]


@pytest.mark.parametrize("name", sorted(SURVEY_SQL))
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_jobs_match_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, SURVEY_SQL[name])


def test_approx_quartiles_rank_error(spark, small_root):
    est = jobs.approx_duration_quartiles(spark, small_root).first()
    values = sorted(r.duration for r in jobs.validate_durations(spark, small_root).filter("valid").collect())
    n = len(values)
    for p, q in ((0.25, est.q1_est), (0.75, est.q3_est)):
        assert q in values
        assert sum(v <= q for v in values) >= (p - 0.01) * n
        assert sum(v >= q for v in values) >= (1 - p - 0.01) * n


def test_cleaned_table_and_dictionary_are_written(spark, small_root):
    from verst.storage import job_path

    kept = jobs.clean_survey_responses(spark, small_root)
    back = read_csv_table(spark, job_path(spark, small_root, "survey/cleaned"))
    assert back.columns[0] == "row_id"
    assert back.count() == kept.count()
    text = spark.read.text(job_path(spark, small_root, "survey/question_dictionary")).first().value
    assert text.startswith("{") and '"q1"' in text


def test_patching_twice_equals_once(spark, small_root):
    once = jobs.patch_survey_choices(spark, small_root)
    free = cleaning.blank_missing(jobs.read_free_text(spark, small_root), ["q1_other_text", "q5_other_text", "q12_text"])
    twice = cleaning.update(once, free)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_survey_is_cleaned_from_csv_files_without_ids(spark, scratch):
    # Answers made up for the test; the free-text table is in two files.
    header = ["duration", "q1", "q1_other_text"]
    choice = [["Duration?", "Gender?", "Other?"], ["300", ' "a",\n b ', ""], ["", "x", "y"], ["120", "x", "y"], ["400", "-1", "c"]]
    free = [["", "", "Other, in words?"], ["", "", "said so"], ["", "", ""], ["", "", ""], ["", "", ""]]
    parts = {"choice.csv": choice, "free/part-0.csv": free[:1], "free/part-1.csv": free[1:]}
    for name, rows in parts.items():
        path = Path(scratch, name)
        path.parent.mkdir(exist_ok=True)
        with path.open("w", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows([header, *rows])
    got = jobs.clean_csv_files(spark, f"{scratch}/choice.csv", f"{scratch}/free", f"{scratch}/out")
    rows = sorted(tuple(r) for r in got.select("position", "duration", "q1", "q1_other_text").collect())
    assert rows[0] == (1, 300, ' "a",\n b ', "said so")
    assert [r[0] for r in rows] == [1, 4]
    written = spark.read.text(f"{scratch}/out/question_dictionary").first().value
    assert json.loads(written) == {"duration": "Duration?", "q1": "Gender?", "q1_other_text": "Other, in words?"}
    back = cleaned_rows(spark, f"{scratch}/out/cleaned")
    assert back == [(r[0], str(r[1]), *r[2:]) for r in rows]


def cleaned_rows(spark, path):
    table = read_csv_table(spark, path, "position")
    return sorted(tuple(r) for r in table.select("position", "duration", "q1", "q1_other_text").collect())
