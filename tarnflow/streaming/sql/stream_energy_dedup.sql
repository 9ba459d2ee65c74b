SELECT DISTINCT tipo, timestamp_origen, valor, porcentaje
FROM (${message_readings})
WHERE tipo IS NOT NULL AND timestamp_origen IS NOT NULL
