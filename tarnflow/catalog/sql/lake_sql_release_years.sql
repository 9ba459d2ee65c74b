SELECT release_year, developer, count(*) AS n_rows, count(DISTINCT nullif(appid, '')) AS n_games,
       avg(price) FILTER (isfinite(price)) AS avg_price,
       max(recommendations) AS max_recommendations
FROM raw_games
WHERE release_year IN ('2024', '2025')
GROUP BY ALL
