-- uses: judged_responses
SELECT
    feed || if(per_coin, '/' || coin_id, '') || strftime(started_at, '/%Y/%m/%d/')
        || feed || if(per_coin, '_' || coin_id, '') || strftime(started_at, '_%Y%m%d_%H%M%S.json')
        AS file_path,
    started_at AS ingestion_timestamp,
    pipeline_run_id,
    source_endpoint,
    50::BIGINT AS top_n_coins_config,
    '1.0' AS schema_version,
    if(per_coin, coin_id, NULL) AS coin_id,
    body AS payload
FROM judged_responses
WHERE usable
QUALIFY response_id = max(response_id) OVER (PARTITION BY file_path)
