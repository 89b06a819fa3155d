"""Checks on physical plans: work is pushed to the scan, Python stays out of
jobs that built-in expressions can do, and shuffles are where they should be."""

from __future__ import annotations

import contextlib
import io

from verst.plans import signals, survey, text


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns(spark, small_root):
    plan = _plan(survey.duration_iqr_fences(spark, small_root))
    assert "ReadSchema: struct<row_id:bigint,duration:string>" in plan


def test_sql_only_jobs_run_no_python(spark, small_root):
    for job in (text.search_sentence_index, text.sentence_tfidf_weights, survey.clean_survey_responses,
                signals.voice_activity_detection):
        plan = _plan(job(spark, small_root))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_voice_activity_shuffles_samples_once(spark, small_root):
    plan = _plan(signals.voice_activity_detection(spark, small_root))
    by_frame = [line for line in plan.splitlines() if "hashpartitioning(signal_id" in line and "frame" in line]
    assert by_frame and all("REPARTITION_BY_COL" in line for line in by_frame)
    assert not [line for line in plan.splitlines() if "hashpartitioning(signal_id" in line and "idx" in line]


def test_sentence_numbering_windows_are_per_range(spark, small_root):
    plan = _plan(text.number_clean_sentences(spark, small_root))
    specs = [line for line in plan.splitlines() if "windowspecdefinition(" in line]
    assert specs and all("windowspecdefinition(_range" in line for line in specs)
