SELECT m.record_id, appid, arrived_at, m.price, g.price AS stored_price,
       (g.price - m.price) / g.price AS discount
FROM (${checked_game_messages}) m JOIN (${current_games}) g USING (appid)
WHERE error_type IS NULL AND arrived_at > processing_timestamp
  AND isfinite(g.price) AND m.price >= 0 AND m.price < g.price
