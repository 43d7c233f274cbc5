-- uses: gold_global_daily
SELECT stats_date, market_cap_change_pct_24h, market_sentiment FROM gold_global_daily
