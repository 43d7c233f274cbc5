-- uses: silver_market_snapshot, gold_global_daily
SELECT coin_id, snapshot_date, market_cap_usd, g.* EXCLUDE (stats_date)
FROM silver_market_snapshot
LEFT JOIN (SELECT * FROM gold_global_daily ORDER BY stats_date DESC LIMIT 1) g ON true
