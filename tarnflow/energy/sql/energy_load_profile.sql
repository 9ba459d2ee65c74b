SELECT tipo, isodow(try_cast(fecha AS DATE))::INT AS weekday, local_hour,
       count(*) AS n_readings, avg(valor) AS mean_valor,
       quantile_cont(valor, 0.1) AS p10, quantile_cont(valor, 0.5) AS p50,
       quantile_cont(valor, 0.9) AS p90
FROM (${latest_readings})
GROUP BY ALL
