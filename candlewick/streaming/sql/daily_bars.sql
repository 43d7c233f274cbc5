-- uses: chart_candidates
SELECT
    coin_id,
    hour_timestamp::DATE AS bar_date,
    min(hour_timestamp) AS first_at,
    max(hour_timestamp) AS last_at,
    first(price_usd ORDER BY hour_timestamp, price_usd) AS open_price,
    max(price_usd) AS high_price,
    min(price_usd) AS low_price,
    last(price_usd ORDER BY hour_timestamp, price_usd) AS close_price
FROM chart_candidates
WHERE reason IS NULL
GROUP BY 1, 2
