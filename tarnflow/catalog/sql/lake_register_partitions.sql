SELECT table_name, partition_key, partition_value,
       count(doc) AS n_records, count(*) - count(doc) AS n_broken,
       min(written_at) >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AS is_new
FROM (SELECT *, ${payload_object} AS doc FROM (${raw_lines}))
WHERE regexp_matches(payload, '[^\s\pZ]')
GROUP BY ALL
