-- uses: global_candidates, raw_totals
SELECT
    bronze_loaded_at, source_file_path, position,
    raw.updated_at AS raw_updated_at,
    stats_timestamp, stats_date
FROM global_candidates JOIN raw_totals USING (bronze_loaded_at, source_file_path, position)
