WITH encoded AS (FROM failed_records)
SELECT stream_name, error_folder, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date,
       count(*) AS n_failures, count(DISTINCT record_id) AS n_records,
       max(attempts) AS max_attempts, count(${payload_object}) AS n_readable
FROM (${decoded_records})
GROUP BY ALL
