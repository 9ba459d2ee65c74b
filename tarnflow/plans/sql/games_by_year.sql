SELECT release_year, ${game_measures}
FROM raw_games
GROUP BY release_year
ORDER BY release_year
