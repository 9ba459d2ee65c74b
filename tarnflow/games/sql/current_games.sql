SELECT *,
       list_distinct(list_filter(string_split(genres, ';'), lambda t: t <> '')) AS genre_set,
       list_distinct(list_filter(string_split(categories, ';'), lambda t: t <> '')) AS category_set
FROM raw_games
WHERE appid <> ''
QUALIFY row_number() OVER (PARTITION BY appid
                           ORDER BY processing_timestamp DESC, record_id DESC) = 1
