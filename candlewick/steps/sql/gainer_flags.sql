-- uses: quotes_with_summary
SELECT coin_id, snapshot_date, price_change_pct_24h, is_top5_gainer FROM quotes_with_summary
