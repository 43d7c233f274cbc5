-- uses: trending_candidates, raw_entries
SELECT
    bronze_loaded_at, source_file_path, position,
    raw.item.score AS raw_score,
    coin_id, trend_position
FROM trending_candidates JOIN raw_entries USING (bronze_loaded_at, source_file_path, position)
