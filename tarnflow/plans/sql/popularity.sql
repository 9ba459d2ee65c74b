SELECT record_id, recommendations, ${popularity_tier} AS popularity FROM raw_games
