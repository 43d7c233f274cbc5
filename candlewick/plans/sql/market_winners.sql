-- uses: market_candidates
SELECT * EXCLUDE (source_file_path, position, reason)
FROM market_candidates
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY coin_id, snapshot_date ORDER BY bronze_loaded_at, source_file_path, position
) = 1
