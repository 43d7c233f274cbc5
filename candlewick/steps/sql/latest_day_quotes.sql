-- uses: silver_market_snapshot
SELECT * FROM silver_market_snapshot QUALIFY snapshot_date = max(snapshot_date) OVER ()
