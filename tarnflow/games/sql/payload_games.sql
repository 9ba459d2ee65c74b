-- The rows of `payloads` with the typed fields of a game, its tiers and its error type.
SELECT *, doc ->> '$.appid' AS appid, doc ->> '$.name' AS name, doc ->> '$.genres' AS genres,
       if(regexp_full_match(doc ->> '$.price', ${numeric_pattern}),
          try_cast(doc ->> '$.price' AS DOUBLE), NULL) AS price,
       CASE WHEN json_type(doc, '$.recommendations') = 'DOUBLE'
            THEN try_cast(trunc(try_cast(doc ->> '$.recommendations' AS DOUBLE)) AS BIGINT)
            WHEN regexp_full_match(doc ->> '$.recommendations', ' *[+-]?\d+ *')
            THEN try_cast(doc ->> '$.recommendations' AS BIGINT) END AS recommendations,
       CASE WHEN json_type(doc, '$.release_year') <> 'VARCHAR'
                 AND try_cast(doc ->> '$.release_year' AS DOUBLE) = 0 THEN 'unknown'
            ELSE coalesce(nullif(doc ->> '$.release_year', ''), 'unknown') END AS release_year,
       ${price_tier} AS price_category,
       ${popularity_tier} AS popularity,
       CASE WHEN doc IS NULL THEN 'bad_json'
            WHEN json_exists(doc, '$.price') AND price IS NULL THEN 'bad_value'
            WHEN json_exists(doc, '$.recommendations') AND recommendations IS NULL THEN 'bad_value'
            END AS error_type
FROM (SELECT *, ${payload_object} AS doc FROM payloads)
