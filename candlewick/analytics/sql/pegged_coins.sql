-- uses: silver_market_snapshot
SELECT
    coin_id,
    peg_usd,
    count(*) AS days,
    count(*) FILTER (deviation > 0.5) AS days_off_peg,
    max(deviation) AS worst_deviation_pct,
    max(snapshot_date) FILTER (deviation > 0.5) AS last_off_peg
FROM (
    SELECT
        *,
        median(current_price_usd) OVER (PARTITION BY coin_id) AS peg_usd,
        abs((current_price_usd - peg_usd) / peg_usd * 100) AS deviation
    FROM silver_market_snapshot
)
GROUP BY 1, 2
HAVING count(*) >= 10 AND days_off_peg * 10 <= count(*)
