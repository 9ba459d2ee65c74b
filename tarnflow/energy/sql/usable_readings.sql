SELECT *, ${instant_micros} AS micros, make_timestamptz(micros) AS reading_at,
       left(timestamp_origen, 10) AS fecha,
       try_cast(substr(timestamp_origen, 12, 2) AS INT) AS local_hour,
       regexp_extract(tipo, '^([^:]*):', 1) AS kind,
       substr(tipo, length(kind) + 2) AS zone
FROM raw_readings
WHERE tipo IS NOT NULL AND isfinite(valor) AND micros IS NOT NULL
