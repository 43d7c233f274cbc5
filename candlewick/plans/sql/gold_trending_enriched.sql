-- uses: silver_trending_coins, silver_market_snapshot
SELECT t.* EXCLUDE (pipeline_run_id), s.coin_id IS NOT NULL AS is_also_top50
FROM silver_trending_coins t
LEFT JOIN silver_market_snapshot s ON s.coin_id = t.coin_id AND s.snapshot_date = t.trend_run_date
