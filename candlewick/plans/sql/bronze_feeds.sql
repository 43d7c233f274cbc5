-- uses: classified_files
SELECT
    feed || '_raw' AS source_table,
    file_path AS source_file_path,
    split_part(file_path, '/', -1) AS source_file_name,
    document ->> 'ingestion_timestamp' AS ingestion_timestamp,
    document ->> 'pipeline_run_id' AS pipeline_run_id,
    document ->> 'source_endpoint' AS source_endpoint,
    try_cast(document ->> 'top_n_coins_config' AS BIGINT) AS top_n_coins_config,
    document ->> 'schema_version' AS schema_version,
    document ->> 'coin_id' AS coin_id,
    if(json_type(items) = 'ARRAY', json_array_length(items), NULL)::INTEGER AS payload_size
FROM (
    SELECT
        *,
        CASE feed
            WHEN 'market_chart' THEN json_extract(document, '$.payload.prices')
            WHEN 'trending' THEN json_extract(document, '$.payload.coins')
            WHEN 'global' THEN NULL
            ELSE json_extract(document, '$.payload')
        END AS items
    FROM classified_files
    WHERE status IN ('ok', 'broken')
)
