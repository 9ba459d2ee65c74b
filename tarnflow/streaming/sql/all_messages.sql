SELECT *, ${payload_object} AS doc, coalesce(strlen(payload), 0) AS size,
       make_timestamptz(epoch_us(arrived_at) // 60000000 * 60000000) AS minute_start
FROM (
    SELECT 'energy' AS stream_name, * FROM energy_messages
    UNION ALL
    SELECT 'games', * FROM game_messages
)
