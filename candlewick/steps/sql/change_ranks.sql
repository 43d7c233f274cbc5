-- uses: silver_market_snapshot
SELECT
    coin_id, snapshot_date, price_change_pct_24h,
    rank() OVER (PARTITION BY snapshot_date ORDER BY price_change_pct_24h DESC NULLS LAST)::INTEGER
        AS gainer_rank_daily
FROM silver_market_snapshot
