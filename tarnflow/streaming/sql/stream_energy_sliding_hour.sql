WITH readings AS (
    SELECT *, ${instant_micros} // 900000000 AS quarter_no, unnest([0, 1, 2, 3]) AS back
    FROM (${message_readings})
)
SELECT tipo, make_timestamptz((quarter_no - back) * 900000000) AS window_start,
       count(*) AS n_messages, avg(valor) AS mean_valor,
       min(valor) AS min_valor, max(valor) AS max_valor
FROM readings
WHERE tipo IS NOT NULL AND isfinite(valor) AND quarter_no IS NOT NULL
GROUP BY ALL
