-- uses: silver_ohlc_history
SELECT
    * EXCLUDE (pipeline_run_id),
    abs(close_price - open_price) AS candle_body,
    high_price - low_price AS candle_range,
    close_price > open_price AS is_bullish,
    (close_price - open_price) / nullif(open_price, 0) * 100 AS pct_change_in_period,
    avg(close_price) OVER (c RANGE INTERVAL 7 DAYS PRECEDING) AS rolling_7day_avg_close,
    avg(close_price) OVER (c RANGE INTERVAL 30 DAYS PRECEDING) AS rolling_30day_avg_close,
    (close_price - lag(close_price) OVER c) / nullif(lag(close_price) OVER c, 0) * 100
        AS daily_return_pct
FROM silver_ohlc_history
WINDOW c AS (PARTITION BY coin_id ORDER BY ohlc_timestamp)
