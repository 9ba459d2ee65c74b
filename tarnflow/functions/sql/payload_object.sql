-- The column `payload` as JSON if it is one strict object, else null.
CASE WHEN json_valid(payload)
      AND regexp_matches(payload, '^\s*\{')
      AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'),
                             '(?i)nan|inf|,\s*[}\]]')
     THEN try_cast(payload AS JSON) END
