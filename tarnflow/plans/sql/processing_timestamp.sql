SELECT record_id,
       strftime(make_timestamp(epoch_us(arrived_at)), '%Y-%m-%dT%H:%M:%S.%f+00:00')
           AS processing_timestamp
FROM game_messages
