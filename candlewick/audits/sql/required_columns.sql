-- uses: classified_files
SELECT
    feed, missing_cols, count(*) AS files, min(file_path) AS first_file,
    if(missing_cols = '', 'PASS', 'FAIL') AS status
FROM (
    SELECT
        feed,
        file_path,
        json_keys(document) AS present,
        concat_ws(
            ',',
            if(feed IN ('ohlc', 'market_chart') AND 'coin_id' NOT IN present, 'coin_id', NULL),
            if(
                feed IN ('coins_markets', 'trending') AND 'ingestion_timestamp' NOT IN present,
                'ingestion_timestamp',
                NULL
            ),
            if('payload' NOT IN present, 'payload', NULL),
            if('pipeline_run_id' NOT IN present, 'pipeline_run_id', NULL)
        ) AS missing_cols
    FROM classified_files
    WHERE status = 'ok'
)
GROUP BY feed, missing_cols
