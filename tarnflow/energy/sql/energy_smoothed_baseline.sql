WITH hours AS (
    SELECT tipo, fecha, local_hour, avg(valor) AS mean_valor
    FROM (${latest_readings})
    WHERE kind = 'Real'
    GROUP BY ALL
), histories AS (
    SELECT *, list(mean_valor) OVER (PARTITION BY tipo, local_hour ORDER BY fecha
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM hours
)
SELECT tipo, fecha, local_hour, mean_valor,
       list_reduce(earlier, lambda so_far, next: 0.3 * next + 0.7 * so_far) AS baseline
FROM histories
