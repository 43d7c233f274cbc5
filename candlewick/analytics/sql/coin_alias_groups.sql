-- uses: silver_market_snapshot
WITH RECURSIVE labels AS (
    SELECT DISTINCT coin_id, nullif(lower(trim(name, ' ')), '') AS label
    FROM silver_market_snapshot
),
reachable AS (
    SELECT coin_id, coin_id AS other FROM labels
    UNION
    SELECT r.coin_id, b.coin_id
    FROM reachable r
    JOIN labels a ON a.coin_id = r.other
    JOIN labels b ON b.label = a.label
)
SELECT coin_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY coin_id
