WITH lags AS (
    SELECT left(timestamp_origen, 10) AS fecha,
           (processing_date - try_cast(left(timestamp_origen, 10) AS DATE))::INT AS lag_days,
           count(DISTINCT record_id) AS n_records, count(DISTINCT tipo) AS n_series
    FROM raw_readings
    WHERE ${instant_micros} IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(n_records) OVER (PARTITION BY fecha ORDER BY lag_days)
          / sum(n_records) OVER (PARTITION BY fecha) AS share_arrived
FROM lags
