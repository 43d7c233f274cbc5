-- uses: envelopes
SELECT
    source_table, source_file_path, bronze_loaded_at, ingestion_timestamp, pipeline_run_id, coin_id
FROM envelopes
QUALIFY bronze_loaded_at = max(bronze_loaded_at) OVER (PARTITION BY source_table)
