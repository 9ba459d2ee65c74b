SELECT 'energy_monthly' AS rollup_name, left(timestamp_origen, 7) AS member,
       count(valor) AS n_raw_values, sum(valor) AS raw_total, sum(valor) AS processed_total
FROM raw_readings
GROUP BY ALL
UNION ALL
SELECT 'games_by_year', release_year,
       count(recommendations), sum(recommendations)::DOUBLE, sum(recommendations)::DOUBLE
FROM raw_games
GROUP BY ALL
