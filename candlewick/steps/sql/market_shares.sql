-- uses: quotes_with_summary
SELECT coin_id, snapshot_date, market_cap_usd, mkt_cap_share_pct FROM quotes_with_summary
