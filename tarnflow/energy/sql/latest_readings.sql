SELECT *, make_timestamptz(micros // 3600000000 * 3600000000) AS utc_hour
FROM (${usable_readings})
QUALIFY row_number() OVER (PARTITION BY tipo, micros
                           ORDER BY processing_date DESC, record_id DESC) = 1
