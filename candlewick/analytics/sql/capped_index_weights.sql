-- uses: ranked_quotes
WITH RECURSIVE passes AS (
    SELECT
        0 AS pass, snapshot_date, coin_id,
        greatest(10, 100 / count(*) OVER (PARTITION BY snapshot_date)) AS ceiling,
        market_cap_usd / day_cap * 100 AS raw_weight_pct,
        raw_weight_pct AS weight_pct
    FROM ranked_quotes
    UNION ALL
    SELECT
        pass + 1, snapshot_date, coin_id, ceiling, raw_weight_pct,
        if(
            weight_pct >= ceiling,
            ceiling,
            raw_weight_pct
                * (100 - sum(if(weight_pct >= ceiling, ceiling, 0)) OVER d)
                / sum(if(weight_pct >= ceiling, 0, raw_weight_pct)) OVER d
        )
    FROM passes
    WHERE pass < 11
    WINDOW d AS (PARTITION BY snapshot_date)
)
SELECT snapshot_date, coin_id, raw_weight_pct, weight_pct FROM passes WHERE pass = 11
