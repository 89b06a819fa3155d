"""Reference SQL (DuckDB dialect) for the survey jobs, over ``survey_choice``
and ``survey_free`` registered under their own names."""

from __future__ import annotations

from verst.functions.strings import MISSING_MARKERS, WHITESPACE_CLASS as _WS

# Columns of the choice table after row_id, and those shared with the free table.
CHOICE_COLUMNS = ("duration", "q1", "q1_other_text", "q2", "q3", "q4", "q5", "q5_other_text", "q6")
SHARED_COLUMNS = ("q1_other_text", "q5_other_text")

_MARKERS = "(" + ", ".join("'" + m.replace("'", "''") + "'" for m in MISSING_MARKERS) + ")"


def _blank(col: str) -> str:
    return f"CASE WHEN {col} IN {_MARKERS} THEN NULL ELSE {col} END"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


_PATCHED = f"""
choice AS (SELECT row_id, {", ".join(f"{_blank(c)} AS {c}" for c in CHOICE_COLUMNS)} FROM survey_choice),
free AS (SELECT row_id, {", ".join(f"{_blank(c)} AS {c}" for c in SHARED_COLUMNS)} FROM survey_free),
patched AS (
    SELECT c.row_id, {", ".join(f"coalesce(f.{c}, c.{c}) AS {c}" if c in SHARED_COLUMNS else f"c.{c}" for c in CHOICE_COLUMNS)}
    FROM choice c LEFT JOIN free f USING (row_id)
)"""

_DURATIONS = f"""
durations AS (
    SELECT row_id, duration AS duration_raw,
           CASE WHEN regexp_matches({_strip('duration')}, '^[+-]?[0-9]+$')
                THEN TRY_CAST({_strip('duration')} AS BIGINT) END AS duration
    FROM survey_choice WHERE row_id <> 0
),
valid AS (SELECT * FROM durations WHERE duration IS NOT NULL),
fences AS (
    SELECT q[1] AS q1, q[2] AS q3, q[2] - q[1] AS iqr,
           q[1] - 1.5 * (q[2] - q[1]) AS lower, q[2] + 1.5 * (q[2] - q[1]) AS upper
    FROM (SELECT quantile_cont(duration, [0.25, 0.75]) AS q FROM valid)
)"""

_CLEANED = _PATCHED + "," + _DURATIONS + f""",
cleaned AS (
    SELECT p.row_id, v.duration, {", ".join(f"p.{c}" for c in CHOICE_COLUMNS if c != "duration")}
    FROM patched p JOIN valid v USING (row_id)
    WHERE v.duration > 120 AND v.duration < (SELECT upper FROM fences)
)"""

PATCH_SURVEY_CHOICES_SQL = "WITH" + _PATCHED + "\nSELECT * FROM patched"

QUESTION_DICTIONARY_SQL = "WITH" + _PATCHED + f"""
SELECT "column", question FROM (
    UNPIVOT (SELECT {", ".join(CHOICE_COLUMNS)} FROM patched WHERE row_id = 0)
    ON {", ".join(CHOICE_COLUMNS)} INTO NAME "column" VALUE question
)"""

VALIDATE_DURATIONS_SQL = "WITH" + _DURATIONS + """
SELECT row_id, duration_raw, duration, duration IS NOT NULL AS valid FROM durations"""

DURATION_IQR_FENCES_SQL = "WITH" + _DURATIONS + "\nSELECT q1, q3, iqr, lower, upper FROM fences"

CLEAN_SURVEY_RESPONSES_SQL = "WITH" + _CLEANED + "\nSELECT * FROM cleaned"

SURVEY_SHAPE_SQL = "WITH" + _CLEANED + """
SELECT 'choice' AS stage, count(*) AS n_rows, 9 AS n_columns FROM survey_choice
UNION ALL SELECT 'free', count(*), 3 FROM survey_free
UNION ALL SELECT 'responses', count(*), 9 FROM patched WHERE row_id <> 0
UNION ALL SELECT 'cleaned', count(*), 9 FROM cleaned"""

SURVEY_COMMON_COLUMNS_SQL = """
WITH shared AS (
    SELECT column_name FROM information_schema.columns WHERE table_name = 'survey_choice'
    INTERSECT
    SELECT column_name FROM information_schema.columns WHERE table_name = 'survey_free'
),
named AS (SELECT column_name FROM shared WHERE column_name <> 'row_id')
SELECT column_name AS "column", CAST((SELECT count(*) FROM named) AS INTEGER) AS n_common FROM named"""

_SOURCES = _PATCHED + """,
sources AS (
    SELECT 'choice' AS source, q1_other_text AS value FROM choice
    UNION ALL SELECT 'free', q1_other_text FROM free
    UNION ALL SELECT 'patched', q1_other_text FROM patched
)"""

ANSWER_VALUE_COUNTS_SQL = "WITH" + _SOURCES + """
SELECT source, value, count(*) AS n FROM sources GROUP BY source, value"""

ANSWER_DISTINCT_COUNT_SQL = "WITH" + _SOURCES + """
SELECT source, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_distinct
FROM sources GROUP BY source"""

PROFILE_ANSWER_COLUMNS_SQL = "WITH" + _PATCHED + f""",
respondents AS (SELECT {", ".join(CHOICE_COLUMNS)} FROM patched WHERE row_id <> 0)
SELECT "column", value, count(*) AS n
FROM respondents UNPIVOT INCLUDE NULLS (value FOR "column" IN ({", ".join(CHOICE_COLUMNS)}))
GROUP BY "column", value"""

_GENDER = _CLEANED + f""",
answers AS (
    SELECT 'q1' AS "column", {_strip('lower(q1)')} AS value FROM cleaned WHERE q1 IS NOT NULL
    UNION ALL
    SELECT 'q1_other_text', {_strip('lower(q1_other_text)')} FROM cleaned WHERE q1_other_text IS NOT NULL
),
gender AS (
    SELECT "column", value, count(*) AS n FROM answers
    WHERE NOT regexp_matches(value, '\\p{{Nd}}')
    GROUP BY "column", value
)"""

TOP_GENDER_ANSWERS_SQL = "WITH" + _GENDER + "\nSELECT * FROM gender"

TOP_GENDER_ANSWERS_MERGED_SQL = "WITH" + _GENDER + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank, value, n
FROM (SELECT value, CAST(sum(n) AS BIGINT) AS n FROM gender GROUP BY value)
ORDER BY n DESC, value LIMIT 6"""

DURATION_OUTLIERS_BY_COUNTRY_SQL = "WITH" + _DURATIONS + f""",
rows AS (
    SELECT d.row_id, {_blank('s.q3')} AS q3, d.duration
    FROM valid d JOIN survey_choice s USING (row_id)
),
g AS (
    SELECT q3, quantile_cont(duration, [0.25, 0.75]) AS q FROM rows GROUP BY q3
)
SELECT r.row_id, r.q3, r.duration
FROM rows r JOIN g ON r.q3 IS NOT DISTINCT FROM g.q3
WHERE r.duration > 120 AND r.duration < g.q[2] + 1.5 * (g.q[2] - g.q[1])"""

DURATION_BOX_SUMMARY_SQL = "WITH" + _DURATIONS + f""",
rows AS (
    SELECT {_blank('s.q2')} AS band, d.duration
    FROM valid d JOIN survey_choice s USING (row_id)
),
g AS (
    SELECT band, n, q[1] AS q1, q[2] AS median, q[3] AS q3,
           q[1] - 1.5 * (q[3] - q[1]) AS lower, q[3] + 1.5 * (q[3] - q[1]) AS upper
    FROM (SELECT band, count(*) AS n, quantile_cont(duration, [0.25, 0.5, 0.75]) AS q FROM rows GROUP BY band)
)
SELECT g.band, g.n, g.q1, g.median, g.q3, g.lower, g.upper,
       min(r.duration) FILTER (WHERE r.duration >= g.lower) AS lower_whisker,
       max(r.duration) FILTER (WHERE r.duration <= g.upper) AS upper_whisker,
       count(*) FILTER (WHERE r.duration < g.lower OR r.duration > g.upper) AS n_outliers
FROM g JOIN rows r ON r.band IS NOT DISTINCT FROM g.band
GROUP BY g.band, g.n, g.q1, g.median, g.q3, g.lower, g.upper"""

# Each job name with the SQL that states its result.
SURVEY_SQL = {
    "patch_survey_choices": PATCH_SURVEY_CHOICES_SQL,
    "question_dictionary": QUESTION_DICTIONARY_SQL,
    "validate_durations": VALIDATE_DURATIONS_SQL,
    "duration_iqr_fences": DURATION_IQR_FENCES_SQL,
    "clean_survey_responses": CLEAN_SURVEY_RESPONSES_SQL,
    "survey_shape": SURVEY_SHAPE_SQL,
    "survey_common_columns": SURVEY_COMMON_COLUMNS_SQL,
    "answer_value_counts": ANSWER_VALUE_COUNTS_SQL,
    "answer_distinct_count": ANSWER_DISTINCT_COUNT_SQL,
    "profile_answer_columns": PROFILE_ANSWER_COLUMNS_SQL,
    "top_gender_answers": TOP_GENDER_ANSWERS_SQL,
    "top_gender_answers_merged": TOP_GENDER_ANSWERS_MERGED_SQL,
    "duration_outliers_by_country": DURATION_OUTLIERS_BY_COUNTRY_SQL,
    "duration_box_summary": DURATION_BOX_SUMMARY_SQL,
}
