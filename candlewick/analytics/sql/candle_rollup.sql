-- uses: silver_ohlc_history
SELECT
    coin_id,
    grain,
    date_trunc(grain, ohlc_date)::DATE AS period_start,
    min_by(open_price, ohlc_timestamp) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    max_by(close_price, ohlc_timestamp) AS close_price,
    count(*) AS candles
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM silver_ohlc_history)
GROUP BY 1, 2, 3
