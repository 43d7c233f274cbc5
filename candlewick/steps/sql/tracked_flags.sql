-- uses: gold_trending_enriched
SELECT trend_run_date, coin_id, market_cap_rank, is_also_top50 FROM gold_trending_enriched
