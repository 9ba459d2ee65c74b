WITH minutes AS (
    SELECT stream_name, partition_key, minute_start, count(*) AS n, sum(size) AS size
    FROM (${all_messages})
    GROUP BY ALL
)
SELECT stream_name, partition_key, sum(n)::BIGINT AS n_messages,
       sum(n) / sum(sum(n)) OVER (PARTITION BY stream_name) AS share,
       sum(size)::BIGINT AS payload_bytes,
       first(minute_start ORDER BY n DESC, minute_start) AS peak_minute, max(n) AS peak_messages
FROM minutes
GROUP BY stream_name, partition_key
