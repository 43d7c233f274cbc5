-- uses: quotes_with_summary
SELECT coin_id, snapshot_date, high_24h_usd, low_24h_usd, price_range_24h_usd
FROM quotes_with_summary
