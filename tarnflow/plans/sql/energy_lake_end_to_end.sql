SELECT grain, left(timestamp_origen, if(grain = 'day', 10, 7)) AS fecha, tipo,
       sum(valor) AS valor_total, avg(porcentaje) AS porcentaje_promedio
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM (${document_readings}))
GROUP BY ALL
