SELECT genre, ${game_measures}
FROM (SELECT *, unnest(string_split(genres, ';')) AS genre FROM (${checked_game_messages}))
WHERE error_type IS NULL
GROUP BY genre
