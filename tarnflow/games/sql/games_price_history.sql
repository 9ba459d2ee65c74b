WITH marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER sendings AS is_change
    FROM (SELECT DISTINCT * FROM raw_games WHERE appid <> '' AND isfinite(price))
    WINDOW sendings AS (PARTITION BY appid ORDER BY processing_timestamp, record_id)
), numbered AS (
    SELECT *, (sum(is_change::INT) OVER sendings)::INT AS version
    FROM marked
    WINDOW sendings AS (PARTITION BY appid ORDER BY processing_timestamp, record_id)
), runs AS (
    SELECT appid, version, price, min(processing_timestamp) AS valid_from, count(*) AS n_records
    FROM numbered
    GROUP BY ALL
)
SELECT appid, version, price, lag(price) OVER versions AS previous_price,
       valid_from, lead(valid_from) OVER versions AS valid_to, n_records
FROM runs
WINDOW versions AS (PARTITION BY appid ORDER BY version)
