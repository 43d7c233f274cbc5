-- uses: quotes_with_summary
SELECT coin_id, snapshot_date, circulating_supply, total_supply, supply_utilisation_pct
FROM quotes_with_summary
