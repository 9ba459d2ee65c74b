WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY stream_name) AS n_objects
    FROM (${all_messages})
    WHERE doc IS NOT NULL
)
SELECT stream_name, field.key AS field_name,
       CASE WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN field.type = 'VARCHAR' THEN 'string'
            ELSE lower(field.type) END AS json_type,
       count(*) AS n_messages, count(*) / max(n_objects) AS share,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM objects, json_each(doc) AS field
GROUP BY ALL
