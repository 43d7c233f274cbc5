-- uses: gold_ohlc_enriched
SELECT coin_id, ohlc_timestamp, open_price, high_price, low_price, close_price, pct_change_in_period
FROM gold_ohlc_enriched
