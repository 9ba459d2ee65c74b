WITH measured AS (
    SELECT tipo, micros // 300000000 AS slot, count(*) AS n_readings, avg(valor) AS valor
    FROM (${latest_readings})
    GROUP BY ALL
), spans AS (
    SELECT *, lead(slot) OVER series - slot AS steps, lead(valor) OVER series - valor AS rise
    FROM measured
    WINDOW series AS (PARTITION BY tipo ORDER BY slot)
), slots AS (
    SELECT * FROM measured
    UNION ALL
    SELECT tipo, slot + step, 0, valor + rise * step / steps
    FROM (SELECT *, unnest(range(1, steps)) AS step FROM spans WHERE steps <= 12)
)
SELECT tipo, make_timestamptz(slot * 300000000) AS slot_start, n_readings, valor FROM slots
