-- uses: market_candidates, raw_quotes
SELECT
    bronze_loaded_at, source_file_path, position,
    raw.last_updated AS raw_last_updated, raw.ath_date AS raw_ath_date,
    snapshot_timestamp, snapshot_date, ath_date
FROM market_candidates JOIN raw_quotes USING (bronze_loaded_at, source_file_path, position)
