CASE WHEN coalesce(recommendations, 0) = 0 THEN 'New'
     WHEN recommendations < 100 THEN 'Low'
     WHEN recommendations < 1000 THEN 'Medium'
     WHEN recommendations < 10000 THEN 'High'
     ELSE 'Very High' END
