-- uses: chart_arrivals
SELECT
    coin_id, hour_timestamp, bronze_loaded_at, volume_usd,
    avg(volume_usd) OVER (PARTITION BY coin_id ORDER BY hour_timestamp ROWS 168 PRECEDING)
        AS avg_volume_7d
FROM chart_arrivals
WHERE NOT is_late
QUALIFY avg_volume_7d > 0 AND volume_usd > 2 * avg_volume_7d
