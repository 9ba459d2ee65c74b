count(*) AS total_games, avg(price) AS avg_price,
sum(recommendations)::BIGINT AS total_recommendations, avg(recommendations) AS avg_recommendations
