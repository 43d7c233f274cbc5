-- uses: trending_candidates
SELECT * EXCLUDE (trended_at, bronze_loaded_at, source_file_path, position, reason)
FROM trending_candidates
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY trend_run_date, coin_id ORDER BY bronze_loaded_at, source_file_path, position
) = 1
