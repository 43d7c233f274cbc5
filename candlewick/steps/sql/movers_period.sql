-- uses: silver_market_snapshot
SELECT max(snapshot_date) - 30 AS first_date, max(snapshot_date) AS last_date
FROM silver_market_snapshot
