SELECT left(timestamp_origen, 10) AS fecha, tipo, count(*) AS n_messages,
       sum(valor) AS valor_total, avg(porcentaje) AS porcentaje_promedio
FROM (${message_readings})
GROUP BY ALL
