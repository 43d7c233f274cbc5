-- uses: market_candidates
SELECT DISTINCT ON (coin_id, snapshot_date)
    coin_id, snapshot_date, bronze_loaded_at, source_file_path, position
FROM market_candidates
WHERE reason IS NULL
ORDER BY bronze_loaded_at, source_file_path, position
