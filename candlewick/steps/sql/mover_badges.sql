-- uses: quotes_with_summary
SELECT
    coin_id, snapshot_date, price_change_pct_24h, is_top5_gainer, is_top5_loser,
    CASE WHEN is_top5_gainer THEN 'Top 5 Gainer' WHEN is_top5_loser THEN 'Top 5 Loser' END
        AS gainer_loser_badge
FROM quotes_with_summary
