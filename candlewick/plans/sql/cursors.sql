SELECT source_table, timezone('UTC', last_processed_ts) AS processed_until
FROM bronze_watermarks
