-- uses: silver_market_snapshot, silver_hourly_timeseries
SELECT
    s.coin_id, snapshot_date, snapshot_timestamp, current_price_usd,
    max(hour_timestamp) AS chart_timestamp,
    max_by(price_usd, hour_timestamp) AS chart_price_usd,
    (current_price_usd - chart_price_usd) / chart_price_usd * 100 AS difference_pct
FROM silver_market_snapshot s
LEFT JOIN silver_hourly_timeseries h
    ON h.coin_id = s.coin_id
    AND hour_timestamp BETWEEN snapshot_timestamp - INTERVAL 2 HOURS AND snapshot_timestamp
GROUP BY 1, 2, 3, 4
