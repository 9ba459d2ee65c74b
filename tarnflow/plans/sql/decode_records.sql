WITH encoded AS (
    SELECT batch_id, generate_subscripts(records, 1)::INT AS record_no,
           unnest(records, recursive := true)
    FROM transform_batches
)
SELECT batch_id, record_no, record_id, decode_error, payload FROM (${decoded_records})
