-- uses: silver_global_stats
SELECT
    stats_date, total_market_cap_usd, total_volume_24h_usd, btc_dominance_pct, eth_dominance_pct,
    100 - btc_dominance_pct - eth_dominance_pct AS altcoin_dominance_pct,
    btc_dominance_pct + eth_dominance_pct AS btc_eth_combined_pct,
    active_cryptos,
    market_cap_change_pct_24h,
    if(market_cap_change_pct_24h > 0, 'Bullish', 'Bearish') AS market_sentiment
FROM silver_global_stats
