-- uses: volume_spikes
SELECT
    coin_id, hour_timestamp, price_usd, volume_usd, avg_volume_7d, is_volume_spike,
    date_diff('second', hour_timestamp, max(hour_timestamp) OVER ()) AS seconds_behind
FROM volume_spikes
QUALIFY hour_timestamp = max(hour_timestamp) OVER (PARTITION BY coin_id)
