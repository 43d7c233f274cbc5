-- uses: gold_ohlc_enriched
SELECT coin_id, ohlc_timestamp, close_price, rolling_30day_avg_close FROM gold_ohlc_enriched
