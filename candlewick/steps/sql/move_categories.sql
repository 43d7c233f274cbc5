-- uses: silver_market_snapshot
SELECT
    coin_id, snapshot_date, price_change_pct_24h,
    CASE sign(price_change_pct_24h) WHEN 1 THEN 'Gainer' WHEN -1 THEN 'Loser' ELSE 'Flat' END
        AS category
FROM silver_market_snapshot
