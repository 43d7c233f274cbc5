-- uses: silver_market_snapshot, silver_global_stats
SELECT
    coin_id,
    count(*) AS days,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS beta,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS alpha_pct,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x) ** 2, NULL) AS r_squared
FROM (
    SELECT coin_id, market_cap_change_pct_24h AS x, price_change_pct_24h AS y
    FROM silver_market_snapshot
    JOIN silver_global_stats ON stats_date = snapshot_date
)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY coin_id
HAVING count(*) >= 5
