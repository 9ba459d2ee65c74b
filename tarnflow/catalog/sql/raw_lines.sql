-- Every line of the objects in table folders, as `payload`.
SELECT object_id, written_at,
       split_part(object_path, '/', 2) AS table_name,
       split_part(split_part(object_path, '/', 3), '=', 1) AS partition_key,
       regexp_replace(split_part(object_path, '/', 3), '^[^=]*=', '') AS partition_value,
       generate_subscripts(string_split(body, chr(10)), 1)::INT AS line_no,
       unnest(string_split(body, chr(10))) AS payload
FROM lake_objects
WHERE regexp_full_match(object_path, 'raw/[^/]+/[^/=]+=[^/]+/[^/]+')
