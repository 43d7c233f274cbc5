-- uses: silver_ohlc_history
WITH closes AS (
    SELECT coin_id, ohlc_date, max_by(close_price, ohlc_timestamp) AS close_price
    FROM silver_ohlc_history
    GROUP BY ALL
)
SELECT
    *,
    count(return_pct) OVER m AS returns_30d,
    stddev_samp(return_pct) OVER m * sqrt(365) AS annualised_volatility
FROM (
    SELECT d.*, (d.close_price - p.close_price) / nullif(p.close_price, 0) * 100 AS return_pct
    FROM closes d
    LEFT JOIN closes p ON p.coin_id = d.coin_id AND p.ohlc_date = d.ohlc_date - 1
)
WINDOW m AS (PARTITION BY coin_id ORDER BY ohlc_date RANGE INTERVAL 29 DAYS PRECEDING)
