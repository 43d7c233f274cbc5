-- uses: trending_candidates, market_candidates
SELECT t.coin_id, trended_at, snapshot_timestamp AS quoted_at, current_price_usd AS price_usd
FROM trending_candidates t
JOIN market_candidates q
    ON q.coin_id = t.coin_id
    AND snapshot_timestamp BETWEEN trended_at - INTERVAL 1 HOUR AND trended_at
WHERE t.reason IS NULL AND q.reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY t.coin_id, trended_at ORDER BY snapshot_timestamp DESC, current_price_usd DESC
) = 1
