-- uses: ranked_quotes
SELECT
    snapshot_date,
    count(*) AS coins,
    max(day_cap)::DOUBLE AS tracked_cap_usd,
    min_by(coin_id, universe_rank) AS largest_coin_id,
    sum(cap_share) FILTER (universe_rank <= 10) AS top10_share_pct,
    sum(cap_share * cap_share) AS herfindahl_index,
    min(universe_rank) FILTER (10 * running_cap >= 9 * day_cap)::BIGINT AS coins_for_90_pct
FROM (
    SELECT
        *,
        market_cap_usd / day_cap * 100 AS cap_share,
        sum(market_cap_usd) OVER (PARTITION BY snapshot_date ORDER BY universe_rank) AS running_cap
    FROM ranked_quotes
)
GROUP BY snapshot_date
