WITH publishers AS (
    SELECT publisher, count(*) AS n_games,
           count(DISTINCT nullif(developer, '')) AS n_developers,
           count(*) FILTER (developer = publisher) AS n_self_published,
           avg(price) FILTER (isfinite(price)) AS avg_price,
           coalesce(sum(recommendations), 0)::BIGINT AS total_recommendations,
           first(appid ORDER BY coalesce(recommendations, 0) DESC, appid) AS top_appid
    FROM (${current_games})
    WHERE publisher <> ''
    GROUP BY publisher
)
SELECT publisher, row_number() OVER ranking AS place, * EXCLUDE (publisher),
       sum(total_recommendations) OVER ranking / nullif(sum(total_recommendations) OVER (), 0)
           AS cumulative_share
FROM publishers
WINDOW ranking AS (ORDER BY total_recommendations DESC, publisher)
