SELECT * FROM raw_games
