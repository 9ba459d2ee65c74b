SELECT record_id, appid, unnest(string_split(genres, ';')) AS genre FROM raw_games
