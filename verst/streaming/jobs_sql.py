"""Reference SQL (DuckDB dialect) for the streaming jobs: once all input has
arrived, each stored table equals its batch counterpart over whole tables."""

from __future__ import annotations

from verst.plans.signals_sql import VOICE_ACTIVITY_DETECTION_SQL
from verst.plans.survey_sql import PATCH_SURVEY_CHOICES_SQL
from verst.plans.text_sql import BUILD_SENTENCE_INDEX_SQL, SEARCH_SENTENCE_INDEX_SQL

INDEX_BOOKS_STREAM_SQL = BUILD_SENTENCE_INDEX_SQL
ANSWER_QUERIES_STREAM_SQL = SEARCH_SENTENCE_INDEX_SQL
SURVEY_PATCH_STREAM_SQL = PATCH_SURVEY_CHOICES_SQL
VAD_SAMPLE_STREAM_SQL = VOICE_ACTIVITY_DETECTION_SQL

# Each job name with the SQL that states its result.
STREAMING_SQL = {
    "index_books_stream": INDEX_BOOKS_STREAM_SQL,
    "answer_queries_stream": ANSWER_QUERIES_STREAM_SQL,
    "survey_patch_stream": SURVEY_PATCH_STREAM_SQL,
    "vad_sample_stream": VAD_SAMPLE_STREAM_SQL,
}
