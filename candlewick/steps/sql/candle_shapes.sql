-- uses: gold_ohlc_enriched
SELECT
    coin_id, ohlc_timestamp, open_price, high_price, low_price, close_price, candle_body,
    candle_range, is_bullish
FROM gold_ohlc_enriched
