SELECT left(timestamp_origen, 10) AS fecha, tipo, count(*) AS n_rows,
       sum(valor) AS valor_total, avg(porcentaje) AS porcentaje_promedio,
       CASE WHEN max(processing_date) < DATE '2026-04-01' THEN 'kept'
            WHEN min(processing_date) >= DATE '2026-04-01' THEN 'inserted'
            ELSE 'updated' END AS status
FROM raw_readings
GROUP BY fecha, tipo
