-- uses: volume_spikes
SELECT
    coin_id,
    min(hour_timestamp) AS started_at,
    max(hour_timestamp) AS ended_at,
    count(*) AS points,
    max(volume_usd) AS peak_volume_usd,
    max(volume_usd / avg_volume_7d) AS peak_ratio,
    (max_by(price_usd, hour_timestamp) - min_by(price_before, hour_timestamp))
        / min_by(price_before, hour_timestamp) * 100 AS price_change_pct
FROM (
    SELECT
        *,
        lag(price_usd) OVER c AS price_before,
        count(*) FILTER (is_volume_spike IS NOT TRUE) OVER c AS quiet_rows
    FROM volume_spikes
    WINDOW c AS (PARTITION BY coin_id ORDER BY hour_timestamp)
)
WHERE is_volume_spike
GROUP BY coin_id, quiet_rows
