SELECT stream_name, minute_start, count(*) AS n_messages, sum(size)::BIGINT AS payload_bytes,
       max(size) AS max_bytes, count(*) - count(doc) AS n_bad_json
FROM (${all_messages})
GROUP BY ALL
