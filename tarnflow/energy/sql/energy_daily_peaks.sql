SELECT tipo, fecha, count(*) AS n_readings,
       max(valor) AS peak, first(reading_at ORDER BY valor DESC, micros) AS peak_at,
       min(valor) AS trough, first(reading_at ORDER BY valor, micros) AS trough_at,
       avg(valor) AS mean_valor,
       if(max(valor) > 0, avg(valor) / max(valor), NULL) AS load_factor
FROM (${latest_readings})
GROUP BY tipo, fecha
