WITH listings AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS n
    FROM (SELECT appid, unnest(genre_set) AS genre FROM (${current_games}))
), pairs AS (
    SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
    FROM listings a JOIN listings b ON a.appid = b.appid AND a.genre < b.genre
    GROUP BY ALL
)
SELECT *, n_both * (SELECT count(DISTINCT appid) FROM listings) / (n_a * n_b) AS lift,
       n_both / (n_a + n_b - n_both) AS overlap
FROM pairs
