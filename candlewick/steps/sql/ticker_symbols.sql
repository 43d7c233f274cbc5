-- uses: market_candidates, raw_quotes
SELECT
    bronze_loaded_at, source_file_path, position,
    raw.symbol AS raw_symbol,
    coin_id, symbol
FROM market_candidates JOIN raw_quotes USING (bronze_loaded_at, source_file_path, position)
