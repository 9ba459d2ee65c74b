WITH changes AS (
    FROM (${checked_game_messages})
    WHERE error_type IS NULL AND appid <> ''
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY arrived_at DESC, record_id DESC) = 1
)
SELECT appid,
       CASE WHEN g.record_id IS NULL THEN 'inserted'
            WHEN arrived_at > processing_timestamp THEN 'updated'
            ELSE 'kept' END AS status,
       if(status = 'kept', g.name, c.name) AS name,
       if(status = 'kept', g.price, c.price) AS price,
       if(status = 'kept', g.recommendations, c.recommendations) AS recommendations,
       if(status = 'kept', processing_timestamp, arrived_at) AS updated_at
FROM (${current_games}) g FULL JOIN changes c USING (appid)
