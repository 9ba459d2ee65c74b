WITH loads AS (
    SELECT strftime(make_timestamp(micros), '%Y-%m') AS utc_month, zone, utc_hour,
           avg(valor) AS zone_load
    FROM (${latest_readings})
    WHERE kind = 'Real' AND zone <> 'Nacional'
    GROUP BY ALL
), totals AS (
    SELECT *, sum(zone_load) OVER (PARTITION BY utc_hour) AS system_load,
           max(zone_load) OVER (PARTITION BY utc_month, zone) AS own_peak
    FROM loads
)
SELECT utc_month, zone, utc_hour AS peak_hour, system_load, zone_load,
       zone_load / nullif(system_load, 0) AS share, own_peak
FROM totals
QUALIFY rank() OVER (PARTITION BY utc_month ORDER BY system_load DESC, utc_hour) = 1
