-- uses: silver_hourly_timeseries, gold_global_daily
SELECT h.*, total_market_cap_usd AS global_market_cap_usd, btc_dominance_pct, market_sentiment
FROM silver_hourly_timeseries h
LEFT JOIN gold_global_daily ON stats_date = hour_timestamp::DATE
