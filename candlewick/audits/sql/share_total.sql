-- uses: gold_second_run
SELECT
    summary_date,
    count(*) AS coins,
    sum(mkt_cap_share_pct) AS share_total_pct,
    count(*) FILTER (is_top5_gainer) AS gainers,
    count(*) FILTER (is_top5_loser) AS losers,
    abs(share_total_pct - 100) > 0.01 OR gainers > 5 OR losers > 5 AS needs_rebuild
FROM gold_second_run
GROUP BY summary_date
