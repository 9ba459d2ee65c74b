WITH steps AS (
    SELECT tipo, lag(reading_at) OVER series AS gap_start, reading_at AS gap_end,
           (micros - lag(micros) OVER series) / 1e6 AS gap_seconds
    FROM (${latest_readings})
    WINDOW series AS (PARTITION BY tipo ORDER BY micros)
)
SELECT *, ceil(gap_seconds / 300)::BIGINT - 1 AS missing_steps FROM steps WHERE gap_seconds > 300
