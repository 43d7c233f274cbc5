-- uses: gold_global_daily
SELECT stats_date, btc_dominance_pct, eth_dominance_pct, altcoin_dominance_pct, btc_eth_combined_pct
FROM gold_global_daily
