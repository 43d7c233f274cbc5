-- uses: silver_hourly_timeseries
SELECT
    g.coin_id, grid_hour, price_usd, market_cap_usd, volume_usd,
    date_diff('second', hour_timestamp, grid_hour) AS age_seconds
FROM (
    SELECT
        coin_id,
        unnest(generate_series(
            date_trunc('hour', min(hour_timestamp)), max(hour_timestamp), INTERVAL 1 HOUR
        )) AS grid_hour
    FROM silver_hourly_timeseries
    GROUP BY coin_id
) g
ASOF JOIN silver_hourly_timeseries h ON h.coin_id = g.coin_id AND grid_hour >= hour_timestamp
WHERE age_seconds <= 86400
