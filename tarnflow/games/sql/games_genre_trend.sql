WITH games AS (
    SELECT *, count(*) OVER (PARTITION BY release_year) AS year_games
    FROM (${current_games})
    WHERE regexp_full_match(release_year, '\d{4}')
), cells AS (
    SELECT genre, release_year, count(*) AS n_games, count(*) / max(year_games) AS share_of_year,
           median(price) FILTER (isfinite(price)) AS median_price
    FROM (SELECT *, unnest(genre_set) AS genre FROM games)
    GROUP BY genre, release_year
)
SELECT c.*, coalesce(p.n_games, 0) AS previous_games, (c.n_games - p.n_games) / p.n_games AS growth
FROM cells c
LEFT JOIN cells p ON p.genre = c.genre AND p.release_year::INT = c.release_year::INT - 1
