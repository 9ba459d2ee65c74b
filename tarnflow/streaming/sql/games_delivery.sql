SELECT record_id, release_year, appid, name, genres, price, recommendations,
       price_category, popularity,
       strftime(make_timestamp(epoch_us(arrived_at)), '%Y-%m-%dT%H:%M:%S.%f+00:00')
           AS processing_timestamp
FROM (${checked_game_messages})
WHERE error_type IS NULL
