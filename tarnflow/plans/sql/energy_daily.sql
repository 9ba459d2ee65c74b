SELECT left(timestamp_origen, 10) AS fecha, tipo,
       sum(valor) AS valor_total, avg(porcentaje) AS porcentaje_promedio
FROM raw_readings
GROUP BY ALL
ORDER BY fecha NULLS FIRST, tipo NULLS FIRST
