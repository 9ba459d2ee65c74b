SELECT record_id, genres, partition_key FROM (${parquet_sink})
