WITH payloads AS (
    SELECT *, record_id IN (SELECT record_id FROM raw_games) AS is_landed
    FROM (${last_failures})
    WHERE stream_name = 'games'
)
SELECT record_id,
       CASE WHEN is_landed THEN 'already_landed'
            ELSE coalesce(decode_error, error_type, 'recovered') END AS status,
       if(status = 'recovered', appid, NULL) AS appid,
       if(status = 'recovered', release_year, NULL) AS release_year,
       if(status = 'recovered', price_category, NULL) AS price_category,
       if(status = 'recovered', popularity, NULL) AS popularity
FROM (${payload_games})
