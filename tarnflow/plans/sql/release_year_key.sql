SELECT record_id, release_year FROM (${checked_game_messages}) WHERE doc IS NOT NULL
