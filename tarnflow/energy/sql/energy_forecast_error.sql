WITH readings AS (${latest_readings})
SELECT zone, p.kind AS plan_kind, m.fecha, count(*) AS n_pairs,
       avg(m.valor) AS mean_real, avg(p.valor) AS mean_plan,
       avg(abs(p.valor - m.valor)) AS mae,
       sqrt(avg((p.valor - m.valor) ** 2)) AS rmse,
       avg(abs((p.valor - m.valor) / nullif(m.valor, 0))) AS mape
FROM readings m JOIN readings p USING (zone, micros)
WHERE m.kind = 'Real' AND p.kind IN ('Prevista', 'Programada')
GROUP BY ALL
