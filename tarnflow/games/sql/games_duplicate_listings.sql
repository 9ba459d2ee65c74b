WITH listings AS (
    SELECT *, trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g'), ' ') AS name_key,
           trim(regexp_replace(lower(developer), '[ \t\r\n]+', ' ', 'g'), ' ') AS developer_key
    FROM (${current_games})
)
SELECT appid, name,
       first_value(appid) OVER (same ORDER BY recommendations DESC NULLS LAST, appid) AS keep_appid,
       count(*) OVER same AS group_size
FROM listings
WHERE name_key <> '' AND developer_key <> ''
WINDOW same AS (PARTITION BY name_key, developer_key)
QUALIFY group_size > 1
