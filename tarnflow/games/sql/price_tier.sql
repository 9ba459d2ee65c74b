CASE WHEN coalesce(price, 0) = 0 THEN 'Free'
     WHEN price < 10 THEN 'Budget'
     WHEN price < 30 THEN 'Standard'
     WHEN price < 60 THEN 'Premium'
     ELSE 'Deluxe' END
