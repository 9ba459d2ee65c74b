WITH payloads AS (
    FROM (${raw_lines}) WHERE table_name = 'games' AND partition_key = 'release_year'
)
SELECT object_id, line_no, partition_value AS release_year,
       json_exists(doc, '$.release_year') AS had_year_field,
       appid, price, recommendations, price_category, popularity
FROM (${payload_games})
WHERE error_type IS NULL
