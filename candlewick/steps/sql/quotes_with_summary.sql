-- uses: silver_market_snapshot, gold_daily_market_summary
SELECT
    s.*, price_range_24h_usd, price_to_ath_pct, supply_utilisation_pct, is_top5_gainer,
    is_top5_loser, mkt_cap_share_pct
FROM silver_market_snapshot s
JOIN gold_daily_market_summary g ON g.coin_id = s.coin_id AND summary_date = snapshot_date
