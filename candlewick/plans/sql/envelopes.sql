SELECT * REPLACE (timezone('UTC', bronze_loaded_at) AS bronze_loaded_at)
FROM (
    SELECT 'coins_markets_raw' AS source_table, * EXCLUDE (payload) FROM coins_markets_raw
    UNION ALL BY NAME
    SELECT 'ohlc_raw' AS source_table, * EXCLUDE (payload) FROM ohlc_raw
    UNION ALL BY NAME
    SELECT 'market_chart_raw' AS source_table, * EXCLUDE (payload) FROM market_chart_raw
    UNION ALL BY NAME
    SELECT 'trending_raw' AS source_table, * EXCLUDE (payload) FROM trending_raw
    UNION ALL BY NAME
    SELECT 'global_raw' AS source_table, * EXCLUDE (payload) FROM global_raw
)
