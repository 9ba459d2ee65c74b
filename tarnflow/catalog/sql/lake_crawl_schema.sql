WITH records AS (
    FROM (SELECT *, ${payload_object} AS doc FROM (${raw_lines})) WHERE doc IS NOT NULL
), seen AS (
    SELECT table_name, field.key AS column_name,
           CASE WHEN field.type IN ('BIGINT', 'UBIGINT')
                THEN if(try_cast(field.value::VARCHAR AS BIGINT) IS NULL, 'DOUBLE', 'BIGINT')
                ELSE nullif(field.type, 'NULL') END AS kind
    FROM records, json_each(doc) AS field
    UNION
    SELECT table_name, partition_key, 'KEY' FROM records
)
SELECT table_name, column_name,
       CASE WHEN bool_and(kind = 'BIGINT') THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            ELSE 'string' END AS data_type,
       count(*) FILTER (kind = 'KEY') > 0 AS is_partition
FROM seen
GROUP BY ALL
