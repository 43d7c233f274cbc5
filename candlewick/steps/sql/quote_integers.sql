-- uses: market_candidates, raw_quotes
SELECT
    bronze_loaded_at, source_file_path, position,
    raw.market_cap AS raw_market_cap, raw.market_cap_rank AS raw_market_cap_rank,
    market_cap_usd, market_cap_rank
FROM market_candidates JOIN raw_quotes USING (bronze_loaded_at, source_file_path, position)
