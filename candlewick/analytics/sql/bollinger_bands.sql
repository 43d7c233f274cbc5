-- uses: silver_ohlc_history
SELECT
    coin_id, ohlc_timestamp, close_price,
    middle_band - 2 * deviation AS lower_band,
    middle_band,
    middle_band + 2 * deviation AS upper_band,
    4 * deviation / nullif(middle_band, 0) * 100 AS band_width_pct
FROM (
    SELECT
        *,
        if(count(*) OVER c = 20, avg(close_price) OVER c, NULL) AS middle_band,
        stddev_pop(close_price) OVER c AS deviation
    FROM silver_ohlc_history
    WINDOW c AS (PARTITION BY coin_id ORDER BY ohlc_timestamp ROWS 19 PRECEDING)
)
