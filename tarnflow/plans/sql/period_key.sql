SELECT record_id, left(timestamp_origen, 10) AS day, left(timestamp_origen, 7) AS month
FROM raw_readings
