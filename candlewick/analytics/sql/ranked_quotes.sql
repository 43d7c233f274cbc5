-- uses: silver_market_snapshot
SELECT
    *,
    row_number() OVER (PARTITION BY snapshot_date ORDER BY market_cap_usd DESC, coin_id)::INTEGER
        AS universe_rank,
    dense_rank() OVER (ORDER BY snapshot_date) AS day_number,
    sum(market_cap_usd) OVER (PARTITION BY snapshot_date) AS day_cap,
    max(snapshot_date) OVER () AS latest_date
FROM silver_market_snapshot
