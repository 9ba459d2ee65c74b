WITH games AS (
    SELECT *, ${price_tier} AS price_category, ${popularity_tier} AS popularity
    FROM (${current_games})
)
SELECT release_year, price_category, popularity, count(*) AS n_games,
       coalesce(sum(recommendations), 0)::BIGINT AS total_recommendations,
       count(*) / (SELECT count(*) FROM games) AS share_of_all
FROM games
GROUP BY CUBE (release_year, price_category, popularity)
HAVING count(*) > 0
