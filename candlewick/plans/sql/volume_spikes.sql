-- uses: silver_hourly_timeseries
SELECT
    *,
    avg(volume_usd) OVER (PARTITION BY coin_id ORDER BY hour_timestamp ROWS 168 PRECEDING)
        AS avg_volume_7d,
    avg_volume_7d * 2 AS spike_threshold,
    if(avg_volume_7d > 0, volume_usd > spike_threshold, false) AS is_volume_spike
FROM silver_hourly_timeseries
