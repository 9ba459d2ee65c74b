WITH encoded AS (
    SELECT *, count(*) OVER same_record AS n_failures
    FROM failed_records
    WINDOW same_record AS (PARTITION BY stream_name, record_id)
    QUALIFY failure_id = max(failure_id) OVER same_record
)
${decoded_records}
