-- uses: market_candidates, raw_quotes
SELECT
    bronze_loaded_at, source_file_path, position,
    raw.total_volume AS raw_total_volume,
    total_volume_24h_usd
FROM market_candidates JOIN raw_quotes USING (bronze_loaded_at, source_file_path, position)
