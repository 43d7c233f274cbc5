-- uses: gold_trending_enriched
WITH numbered AS (
    SELECT
        *,
        trend_run_date
            - row_number() OVER (PARTITION BY coin_id ORDER BY trend_run_date)::INTEGER AS streak
    FROM gold_trending_enriched
)
SELECT
    coin_id,
    count(*) AS days_trending,
    count(*) FILTER (is_also_top50) AS days_tracked,
    min(trend_position) AS best_position,
    min(trend_run_date) AS first_date,
    max(trend_run_date) AS last_date,
    max(streak_days) AS longest_streak_days,
    first(trend_run_date ORDER BY streak_days DESC, trend_run_date) AS streak_start
FROM (SELECT *, count(*) OVER (PARTITION BY coin_id, streak) AS streak_days FROM numbered)
GROUP BY coin_id
