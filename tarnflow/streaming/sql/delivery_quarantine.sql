SELECT 'energy' AS stream_name, record_id, 'bad_json' AS error_type,
       partition_key, arrived_at, payload
FROM energy_messages
WHERE ${payload_object} IS NULL
UNION ALL
SELECT 'games', record_id, error_type, partition_key, arrived_at, payload
FROM (${checked_game_messages})
WHERE error_type IS NOT NULL
