-- uses: classified_files
SELECT
    file_path, feed, status,
    strlen(content) AS size_bytes,
    document ->> 'pipeline_run_id' AS pipeline_run_id,
    document ->> 'coin_id' AS coin_id,
    timezone('UTC', try_cast(document ->> 'ingestion_timestamp' AS TIMESTAMPTZ)) AS ingested_at
FROM classified_files
