-- uses: silver_market_snapshot, gold_global_daily
SELECT
    d.*,
    sum(gainers - losers) OVER (ORDER BY snapshot_date)::BIGINT AS advance_decline_line,
    market_sentiment
FROM (
    SELECT
        snapshot_date,
        count(*) FILTER (price_change_pct_24h > 0) AS gainers,
        count(*) FILTER (price_change_pct_24h < 0) AS losers,
        count(*) - gainers - losers AS flat,
        median(price_change_pct_24h) AS median_change_pct
    FROM silver_market_snapshot
    GROUP BY snapshot_date
) d
LEFT JOIN gold_global_daily ON stats_date = snapshot_date
