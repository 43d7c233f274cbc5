-- uses: quotes_with_summary
SELECT coin_id, snapshot_date, current_price_usd, ath_usd, price_to_ath_pct FROM quotes_with_summary
