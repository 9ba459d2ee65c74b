WITH ends AS (
    SELECT first(tier ORDER BY processing_timestamp, record_id) AS from_popularity,
           last(tier ORDER BY processing_timestamp, record_id) AS to_popularity,
           last(recommendations ORDER BY processing_timestamp, record_id)
               - first(recommendations ORDER BY processing_timestamp, record_id) AS gain
    FROM (SELECT *, ${popularity_tier} AS tier FROM raw_games)
    WHERE appid <> '' AND recommendations IS NOT NULL
    GROUP BY appid
    HAVING count(DISTINCT record_id) > 1
)
SELECT from_popularity, to_popularity, count(*) AS n_games,
       count(*) / sum(count(*)) OVER (PARTITION BY from_popularity) AS share_of_from,
       sum(gain)::BIGINT AS total_gain
FROM ends
GROUP BY from_popularity, to_popularity
