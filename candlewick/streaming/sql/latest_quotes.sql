-- uses: market_candidates
SELECT
    coin_id, snapshot_timestamp, name, symbol, current_price_usd, market_cap_usd,
    price_change_pct_24h
FROM market_candidates
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY coin_id
    ORDER BY snapshot_timestamp DESC, bronze_loaded_at, source_file_path, position
) = 1
