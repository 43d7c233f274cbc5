-- uses: silver_market_snapshot
SELECT
    *,
    if(
        return_7d_pct IS NULL,
        NULL,
        rank() OVER (PARTITION BY snapshot_date ORDER BY return_7d_pct DESC NULLS LAST)
    )::INTEGER AS rank_7d
FROM (
    SELECT
        s.coin_id,
        s.snapshot_date,
        (s.current_price_usd - d.current_price_usd) / d.current_price_usd * 100 AS return_1d_pct,
        (s.current_price_usd - w.current_price_usd) / w.current_price_usd * 100 AS return_7d_pct,
        (s.current_price_usd - m.current_price_usd) / m.current_price_usd * 100 AS return_30d_pct
    FROM silver_market_snapshot s
    LEFT JOIN silver_market_snapshot d
        ON d.coin_id = s.coin_id AND d.snapshot_date = s.snapshot_date - 1
    LEFT JOIN silver_market_snapshot w
        ON w.coin_id = s.coin_id AND w.snapshot_date = s.snapshot_date - 7
    LEFT JOIN silver_market_snapshot m
        ON m.coin_id = s.coin_id AND m.snapshot_date = s.snapshot_date - 30
)
