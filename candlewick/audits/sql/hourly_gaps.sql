-- uses: silver_hourly_timeseries
SELECT
    coin_id,
    date_trunc('hour', lag(hour_timestamp) OVER c) + INTERVAL 1 HOUR AS gap_start,
    date_trunc('hour', hour_timestamp) AS gap_end,
    date_diff('hour', gap_start, gap_end) AS missing_hours,
    lag(price_usd) OVER c AS price_before,
    price_usd AS price_after
FROM silver_hourly_timeseries
WINDOW c AS (PARTITION BY coin_id ORDER BY hour_timestamp)
QUALIFY missing_hours > 0
