-- uses: silver_hourly_timeseries, silver_ohlc_history
SELECT
    c.coin_id, ohlc_timestamp, low_price, high_price,
    count(*) AS points,
    min(price_usd) AS min_price,
    max(price_usd) AS max_price,
    count(*) FILTER (price_usd < low_price * 0.99 OR price_usd > high_price * 1.01)
        AS points_outside
FROM silver_hourly_timeseries h
ASOF JOIN silver_ohlc_history c ON h.coin_id = c.coin_id AND hour_timestamp <= ohlc_timestamp
WHERE ohlc_timestamp < hour_timestamp + INTERVAL 4 HOURS
GROUP BY ALL
