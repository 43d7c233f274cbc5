-- uses: silver_market_snapshot
SELECT coin_id, name AS coin_name
FROM silver_market_snapshot
QUALIFY snapshot_date = max(snapshot_date) OVER ()
