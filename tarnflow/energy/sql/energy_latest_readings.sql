SELECT tipo, reading_at, fecha, record_id, valor, porcentaje, n_versions, corrected
FROM (${latest_readings})
JOIN (
    SELECT tipo, micros, count(DISTINCT record_id) AS n_versions,
           min(valor) <> max(valor) AS corrected
    FROM (${usable_readings})
    GROUP BY tipo, micros
) USING (tipo, micros)
