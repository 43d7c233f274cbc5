-- uses: silver_market_snapshot
SELECT
    coin_id,
    row_number() OVER c::INTEGER AS version,
    name,
    symbol,
    snapshot_date AS valid_from,
    lead(snapshot_date) OVER c AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT *
    FROM silver_market_snapshot
    WHERE name IS NOT NULL AND symbol IS NOT NULL
    QUALIFY [name, symbol] IS DISTINCT FROM
        lag([name, symbol]) OVER (PARTITION BY coin_id ORDER BY snapshot_date)
)
WINDOW c AS (PARTITION BY coin_id ORDER BY snapshot_date)
