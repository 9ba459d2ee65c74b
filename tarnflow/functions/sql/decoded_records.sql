-- The rows of `encoded` with the text in their base64 column `data`.
SELECT *,
       CASE WHEN regexp_full_match(data, '[A-Za-z0-9+/]*={0,2}') AND length(data) % 4 = 0
            THEN try(from_base64(data)) END AS content,
       try(decode(content)) AS payload,
       CASE WHEN content IS NULL THEN 'bad_base64' WHEN payload IS NULL THEN 'bad_utf8' END
           AS decode_error
FROM encoded
