SELECT record_id, price, ${price_tier} AS price_category FROM raw_games
