-- uses: market_candidates, candle_candidates, chart_candidates, trending_candidates, global_candidates
SELECT
    source_table, source_file_path, bronze_loaded_at, position, reason, coin_id, key_time,
    concat(key_time, coin_id) AS merge_key
FROM (
    SELECT 'coins_markets_raw' AS source_table, snapshot_date::TIMESTAMP AS key_time, *
    FROM market_candidates
    UNION ALL BY NAME
    SELECT 'ohlc_raw' AS source_table, ohlc_timestamp AS key_time, * FROM candle_candidates
    UNION ALL BY NAME
    SELECT 'market_chart_raw' AS source_table, hour_timestamp AS key_time, * FROM chart_candidates
    UNION ALL BY NAME
    SELECT 'trending_raw' AS source_table, trend_run_date AS key_time, * FROM trending_candidates
    UNION ALL BY NAME
    SELECT 'global_raw' AS source_table, stats_date AS key_time, * FROM global_candidates
)
