SELECT record_id, strftime(make_timestamp(epoch_us(arrived_at)), '%Y-%m-%d') AS processing_date
FROM energy_messages
