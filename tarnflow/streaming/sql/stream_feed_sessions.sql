WITH marked AS (
    SELECT *, epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER feed) > 900000000 AS is_start
    FROM energy_messages
    WINDOW feed AS (PARTITION BY partition_key ORDER BY arrived_at)
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER feed AS session_no
    FROM marked
    WINDOW feed AS (PARTITION BY partition_key ORDER BY arrived_at)
)
SELECT partition_key, min(arrived_at) AS session_start, max(arrived_at) AS session_end,
       count(*) AS n_messages
FROM numbered
GROUP BY partition_key, session_no
