-- uses: bronze_feeds
SELECT
    source_file_path,
    if(rank() OVER (ORDER BY timezone('UTC', modified_at)::DATE) = 1, 1, 2) AS load_run,
    coin_id,
    payload_size AS candles
FROM bronze_feeds
JOIN landing_files ON file_path = source_file_path
WHERE source_table = 'ohlc_raw'
