-- uses: market_winners, cursors
WITH seen AS (
    SELECT 1 AS run, *
    FROM market_winners
    WHERE bronze_loaded_at
        <= (SELECT processed_until FROM cursors WHERE source_table = 'coins_markets_raw')
    UNION ALL
    SELECT 2 AS run, * FROM market_winners
)
SELECT
    snapshot_date AS summary_date, coin_id, market_cap_usd, price_change_pct_24h,
    row_number() OVER (d ORDER BY price_change_pct_24h DESC NULLS LAST, coin_id) <= 5
        AS is_top5_gainer,
    row_number() OVER (d ORDER BY price_change_pct_24h NULLS FIRST, coin_id) <= 5 AS is_top5_loser,
    market_cap_usd / sum(market_cap_usd) OVER d * 100 AS mkt_cap_share_pct,
    run AS written_in_run
FROM seen
WINDOW d AS (PARTITION BY run, snapshot_date)
QUALIFY run = min(run) OVER (PARTITION BY coin_id, snapshot_date)
