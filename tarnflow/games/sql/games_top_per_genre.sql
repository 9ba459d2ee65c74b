SELECT genre, release_year,
       (row_number() OVER (PARTITION BY genre, release_year
                           ORDER BY recommendations DESC, appid))::INT AS place,
       appid, name, price, recommendations
FROM (SELECT *, unnest(genre_set) AS genre FROM (${current_games}))
WHERE recommendations IS NOT NULL
QUALIFY place <= 10
