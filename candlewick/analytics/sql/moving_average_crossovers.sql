-- uses: gold_ohlc_enriched
SELECT
    coin_id,
    ohlc_timestamp,
    CASE
        WHEN rolling_7day_avg_close > rolling_30day_avg_close * 1.0001 THEN 'up'
        WHEN rolling_7day_avg_close < rolling_30day_avg_close * 0.9999 THEN 'down'
    END AS direction,
    close_price, rolling_7day_avg_close, rolling_30day_avg_close
FROM gold_ohlc_enriched
WHERE direction IS NOT NULL
QUALIFY direction <> lag(direction) OVER (PARTITION BY coin_id ORDER BY ohlc_timestamp)
