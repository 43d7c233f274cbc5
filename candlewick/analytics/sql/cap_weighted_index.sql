-- uses: ranked_quotes
SELECT *, 100 * product(growth_factor) OVER (ORDER BY snapshot_date) AS index_level
FROM (
    SELECT
        q.snapshot_date,
        count(p.coin_id) AS members,
        coalesce(
            sum(q.current_price_usd / p.current_price_usd * p.market_cap_usd)
                / sum(p.market_cap_usd),
            1
        ) AS growth_factor
    FROM ranked_quotes q
    LEFT JOIN (FROM ranked_quotes WHERE universe_rank <= 50) p
        ON p.coin_id = q.coin_id AND p.day_number = q.day_number - 1
    GROUP BY q.snapshot_date
)
