-- uses: ranked_quotes
SELECT
    coin_id,
    min(snapshot_date) AS first_date,
    max(snapshot_date) AS last_date,
    count(*) AS days,
    min(market_cap_rank) AS best_rank,
    min_by(current_price_usd, snapshot_date) AS entry_price_usd,
    max_by(current_price_usd, snapshot_date) AS exit_price_usd,
    last_date = max(latest_date) AS is_current
FROM (
    SELECT *, day_number - row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_date) AS spell
    FROM ranked_quotes
)
GROUP BY coin_id, spell
