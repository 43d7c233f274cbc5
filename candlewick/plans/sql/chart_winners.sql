-- uses: chart_candidates
SELECT * EXCLUDE (source_file_path, position, reason)
FROM chart_candidates
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY coin_id, hour_timestamp ORDER BY bronze_loaded_at, source_file_path, position
) = 1
