-- uses: gold_ohlc_enriched
SELECT coin_id, ohlc_timestamp, close_price, daily_return_pct FROM gold_ohlc_enriched
