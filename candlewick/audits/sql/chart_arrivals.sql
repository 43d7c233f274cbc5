-- uses: chart_winners
SELECT
    *,
    coalesce(
        hour_timestamp < max(hour_timestamp) OVER (
            PARTITION BY coin_id ORDER BY bronze_loaded_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
        ),
        false
    ) AS is_late
FROM chart_winners
