-- uses: bronze_feeds
SELECT source_file_path, coin_id, payload_size AS points
FROM bronze_feeds
WHERE source_table = 'market_chart_raw'
