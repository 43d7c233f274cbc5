-- uses: volume_spikes, gold_global_daily
SELECT
    coin_id,
    month_start,
    sentiment AS market_sentiment,
    count(*) AS points,
    count(*) FILTER (is_volume_spike) AS spikes,
    count(DISTINCT coin_id) FILTER (is_volume_spike) AS spiking_coins,
    spikes / points AS spike_fraction,
    avg(volume_usd) AS mean_volume_usd
FROM (
    SELECT
        v.*,
        date_trunc('month', hour_timestamp)::DATE AS month_start,
        coalesce(market_sentiment, 'Unknown') AS sentiment
    FROM volume_spikes v
    LEFT JOIN gold_global_daily ON stats_date = hour_timestamp::DATE
)
GROUP BY CUBE (coin_id, month_start, sentiment)
HAVING points > 0
