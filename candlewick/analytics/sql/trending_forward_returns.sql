-- uses: silver_market_snapshot, silver_trending_coins
SELECT
    horizon_days,
    was_trending,
    count(*) AS observations,
    avg(outcome) AS mean_return_pct,
    median(outcome) AS median_return_pct,
    avg((outcome > 0)::INTEGER) AS rising_fraction
FROM (
    SELECT
        horizon_days,
        t.coin_id IS NOT NULL AS was_trending,
        (l.current_price_usd - s.current_price_usd) / s.current_price_usd * 100 AS outcome
    FROM (SELECT *, unnest([1, 3, 7]) AS horizon_days FROM silver_market_snapshot) s
    JOIN silver_market_snapshot l
        ON l.coin_id = s.coin_id AND l.snapshot_date = s.snapshot_date + horizon_days
    LEFT JOIN silver_trending_coins t
        ON t.coin_id = s.coin_id AND t.trend_run_date = s.snapshot_date
)
GROUP BY 1, 2
