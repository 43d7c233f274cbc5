-- uses: global_candidates
SELECT * EXCLUDE (bronze_loaded_at, source_file_path, position, reason)
FROM global_candidates
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY stats_date ORDER BY bronze_loaded_at, source_file_path) = 1
