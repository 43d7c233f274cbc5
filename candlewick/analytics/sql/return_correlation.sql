-- uses: ranked_quotes
WITH changes AS (
    SELECT coin_id, snapshot_date, price_change_pct_24h AS change
    FROM ranked_quotes
    WHERE change IS NOT NULL
)
SELECT
    c.coin_id,
    l.coin_id AS leader_id,
    count(*) AS shared_days,
    if(
        count(DISTINCT c.change) > 1 AND count(DISTINCT l.change) > 1,
        corr(c.change, l.change),
        NULL
    ) AS correlation
FROM changes c
JOIN changes l ON l.snapshot_date = c.snapshot_date AND l.coin_id <> c.coin_id
WHERE l.coin_id IN (
    SELECT coin_id FROM ranked_quotes WHERE snapshot_date = latest_date AND universe_rank <= 50
)
GROUP BY 1, 2
HAVING shared_days >= 5
