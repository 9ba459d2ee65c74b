WITH payloads AS (
    SELECT *, record_id IN (SELECT record_id FROM raw_readings) AS is_landed
    FROM (${last_failures})
    WHERE stream_name = 'energy'
)
SELECT record_id, n_failures,
       CASE WHEN is_landed THEN 'already_landed'
            ELSE coalesce(decode_error, if(doc IS NULL, 'bad_json', 'recovered')) END AS status,
       if(status = 'recovered', strftime(make_timestamp(epoch_us(arrived_at)), '%Y-%m-%d'), NULL)
           AS processing_date,
       if(status = 'recovered', tipo, NULL) AS tipo,
       if(status = 'recovered', valor, NULL) AS valor,
       if(status = 'recovered', timestamp_origen, NULL) AS timestamp_origen
FROM (${payload_readings})
