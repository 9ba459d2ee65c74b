WITH records AS (
    SELECT *, ${payload_object} AS doc
    FROM (${raw_lines})
    WHERE doc IS NOT NULL
      AND table_name || '/' || partition_key IN ('readings/processing_date', 'games/release_year')
    QUALIFY min(written_at) OVER (PARTITION BY table_name) < TIMESTAMPTZ '2026-04-01 00:00:00+00'
), fields AS (
    SELECT table_name, partition_value,
           if(json_type(doc, '$.tipo') = 'VARCHAR', doc ->> '$.tipo', NULL) AS tipo,
           if(json_type(doc, '$.timestamp_origen') = 'VARCHAR', doc ->> '$.timestamp_origen', NULL)
               AS moment,
           if(json_type(doc, '$.genres') = 'VARCHAR', doc ->> '$.genres', NULL) AS genres,
           doc ->> if(table_name = 'games', '$.recommendations', '$.valor') AS summed,
           doc ->> if(table_name = 'games', '$.price', '$.porcentaje') AS averaged
    FROM records
), members AS (
    SELECT unnest(['energy_daily', 'energy_monthly']) AS job,
           unnest([left(moment, 10), left(moment, 7)]) AS member, tipo, summed, averaged
    FROM fields WHERE table_name = 'readings'
    UNION ALL
    SELECT 'games_by_year', partition_value, NULL, summed, averaged
    FROM fields WHERE table_name = 'games'
    UNION ALL
    SELECT 'games_by_genre', unnest(string_split(genres, ';')), NULL, summed, averaged
    FROM fields WHERE table_name = 'games'
)
SELECT job, member, tipo, count(*) AS n_rows,
       sum(try_cast(summed AS DOUBLE)) FILTER (regexp_full_match(summed, ${numeric_pattern}))
           AS total,
       avg(try_cast(averaged AS DOUBLE)) FILTER (regexp_full_match(averaged, ${numeric_pattern}))
           AS mean
FROM members
GROUP BY ALL
