SELECT * FROM game_messages
