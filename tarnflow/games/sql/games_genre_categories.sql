WITH listings AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS genre_games
    FROM (SELECT *, unnest(genre_set) AS genre FROM (${current_games}))
)
SELECT genre, category, count(*) AS n_games, count(*) / max(genre_games) AS share_of_genre,
       avg(price) FILTER (isfinite(price)) AS avg_price,
       avg(recommendations) AS avg_recommendations
FROM (SELECT *, unnest(category_set) AS category FROM listings)
GROUP BY genre, category
