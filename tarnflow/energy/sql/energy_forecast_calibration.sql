WITH readings AS (${latest_readings}),
pairs AS (
    SELECT zone, m.valor AS y, f.valor AS x
    FROM readings m JOIN readings f USING (zone, micros)
    WHERE m.kind = 'Real' AND f.kind = 'Prevista'
      AND x > 0 AND y > 0 AND x <= 2 * y AND y <= 2 * x
), fits AS (
    SELECT zone, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM pairs
    GROUP BY zone
    HAVING count(*) >= 3 AND min(x) < max(x)
)
SELECT zone, count(*) AS n_pairs, slope, intercept,
       sqrt(avg((y - x) ** 2)) AS rmse_before,
       sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse_after
FROM pairs LEFT JOIN fits USING (zone)
GROUP BY ALL
