${games_by_genre}
