SELECT tipo, reading_at, record_id, valor, median(valor) OVER same_hour AS hour_median
FROM (${latest_readings})
WINDOW same_hour AS (PARTITION BY tipo, utc_hour)
QUALIFY count(*) OVER same_hour >= 3 AND abs(valor - hour_median) > abs(hour_median) / 2
