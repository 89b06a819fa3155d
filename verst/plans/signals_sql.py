"""Reference SQL (DuckDB dialect) for the voice activity jobs over
``signal_samples``."""

from __future__ import annotations

_FRAMES = """
s AS (
    SELECT DISTINCT signal_id, idx, CAST(amp AS DOUBLE) AS amp,
           CAST(floor(CAST(0.03 AS DOUBLE) * sr) AS BIGINT) AS size
    FROM signal_samples
),
f AS (
    SELECT signal_id, idx // size AS frame, count(*) AS n, any_value(size) AS size, avg(abs(amp)) AS energy_raw
    FROM s WHERE size > 0 GROUP BY signal_id, idx // size
),
kept AS (SELECT signal_id, frame, energy_raw FROM f WHERE n = size),
b AS (SELECT signal_id, min(energy_raw) AS lo, max(energy_raw) AS hi FROM kept GROUP BY signal_id),
scaled AS (
    SELECT k.signal_id, k.frame, k.energy_raw,
           CASE WHEN b.hi > b.lo THEN (k.energy_raw - b.lo) / (b.hi - b.lo) END AS energy
    FROM kept k JOIN b USING (signal_id)
)"""

VOICE_ACTIVITY_DETECTION_SQL = "WITH" + _FRAMES + """
SELECT signal_id, frame, energy_raw, energy, CASE WHEN energy > 0.01 THEN 1 ELSE 0 END AS label
FROM scaled"""

ACTIVE_FRAME_SHARE_SQL = "WITH" + _FRAMES + """
SELECT signal_id, t AS threshold, count(*) AS n_frames,
       count(*) FILTER (WHERE energy > t) AS n_active,
       count(*) FILTER (WHERE energy > t) / count(*) AS share
FROM scaled, (VALUES (0.01::DOUBLE), (0.04::DOUBLE)) v(t)
GROUP BY signal_id, t"""

# Each job name with the SQL that states its result.
SIGNALS_SQL = {
    "voice_activity_detection": VOICE_ACTIVITY_DETECTION_SQL,
    "active_frame_share": ACTIVE_FRAME_SHARE_SQL,
}
