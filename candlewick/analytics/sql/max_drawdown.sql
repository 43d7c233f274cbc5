-- uses: silver_hourly_timeseries
WITH falls AS (
    SELECT
        *,
        max(price_usd) OVER (PARTITION BY coin_id ORDER BY hour_timestamp) AS peak,
        (price_usd - peak) / peak * 100 AS fall
    FROM silver_hourly_timeseries
),
worst AS (
    SELECT coin_id, hour_timestamp AS trough_at, peak AS lost_peak
    FROM falls
    WHERE fall < 0
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY fall, hour_timestamp) = 1
)
SELECT
    coin_id,
    min(fall) AS max_drawdown_pct,
    min(hour_timestamp) FILTER (price_usd = lost_peak) AS peak_at,
    trough_at,
    min(hour_timestamp) FILTER (hour_timestamp > trough_at AND price_usd >= lost_peak)
        AS recovered_at,
    max_by(fall, hour_timestamp) AS current_drawdown_pct
FROM falls
LEFT JOIN worst USING (coin_id)
GROUP BY coin_id, trough_at
