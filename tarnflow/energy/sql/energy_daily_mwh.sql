WITH durations AS (
    SELECT *, least((lead(micros) OVER (PARTITION BY tipo ORDER BY micros) - micros) / 1e6, 300)
                  AS lasted
    FROM (${latest_readings})
), days AS (
    SELECT tipo, fecha, sum(lasted) AS covered_seconds, sum(valor * lasted / 3600) AS mwh
    FROM durations
    GROUP BY ALL
)
SELECT *, sum(mwh) OVER (PARTITION BY tipo, left(fecha, 7) ORDER BY fecha) AS month_to_date_mwh
FROM days
