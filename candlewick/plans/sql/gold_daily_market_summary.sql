-- uses: silver_market_snapshot
SELECT
    snapshot_date AS summary_date,
    coin_id, name, symbol, current_price_usd, market_cap_usd, market_cap_rank, total_volume_24h_usd,
    high_24h_usd - low_24h_usd AS price_range_24h_usd,
    price_change_pct_24h,
    row_number() OVER (d ORDER BY price_change_pct_24h DESC NULLS LAST, coin_id) <= 5
        AS is_top5_gainer,
    row_number() OVER (d ORDER BY price_change_pct_24h NULLS FIRST, coin_id) <= 5 AS is_top5_loser,
    market_cap_usd / sum(market_cap_usd) OVER d * 100 AS mkt_cap_share_pct,
    if(ath_usd > 0, (current_price_usd - ath_usd) / ath_usd * 100, NULL) AS price_to_ath_pct,
    if(total_supply > 0, circulating_supply / total_supply * 100, NULL) AS supply_utilisation_pct
FROM silver_market_snapshot
WINDOW d AS (PARTITION BY snapshot_date)
