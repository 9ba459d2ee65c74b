SELECT genre, ${game_measures}
FROM (SELECT *, unnest(string_split(genres, ';')) AS genre FROM raw_games)
GROUP BY genre
ORDER BY total_games DESC, genre
