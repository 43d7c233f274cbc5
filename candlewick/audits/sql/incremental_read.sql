-- uses: envelopes, cursors
SELECT
    source_table, source_file_path, bronze_loaded_at, pipeline_run_id, coin_id,
    processed_until AS old_cursor,
    max(bronze_loaded_at) OVER (PARTITION BY source_table) AS new_cursor
FROM envelopes
LEFT JOIN cursors USING (source_table)
WHERE coalesce(bronze_loaded_at > processed_until, true)
