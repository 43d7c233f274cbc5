-- uses: envelopes
SELECT
    source_file_path, ingestion_timestamp, pipeline_run_id, source_endpoint, top_n_coins_config,
    schema_version, coin_id
FROM envelopes
