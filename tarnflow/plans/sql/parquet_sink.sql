SELECT *, if(genres <> '', split_part(genres, ';', 1), 'Unknown') AS partition_key FROM raw_games
