-- The rows of `payloads` with the typed fields of a reading; `doc` is null for bad JSON.
SELECT *,
       if(json_type(doc, '$.tipo') = 'VARCHAR', doc ->> '$.tipo', NULL) AS tipo,
       if(regexp_full_match(doc ->> '$.valor', ${numeric_pattern}),
          try_cast(doc ->> '$.valor' AS DOUBLE), NULL) AS valor,
       if(json_type(doc, '$.timestamp_origen') = 'VARCHAR', doc ->> '$.timestamp_origen', NULL)
           AS timestamp_origen,
       if(regexp_full_match(doc ->> '$.porcentaje', ${numeric_pattern}),
          try_cast(doc ->> '$.porcentaje' AS DOUBLE), NULL) AS porcentaje
FROM (SELECT *, ${payload_object} AS doc FROM payloads)
