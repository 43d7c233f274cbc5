-- uses: close_returns
SELECT
    *,
    stddev_samp(daily_return_pct) OVER (
        PARTITION BY coin_id ORDER BY ohlc_timestamp ROWS 29 PRECEDING
    ) * sqrt(365) AS annualised_volatility_30d
FROM close_returns
