-- uses: all_candidates, cursors, feed_names
SELECT
    feed || '_raw' AS bronze_source,
    count(*) FILTER (is_new) AS rows_from_bronze,
    count(kept_key) FILTER (is_new) AS rows_after_quality_filter,
    count(DISTINCT kept_key) FILTER (is_new) AS rows_after_dedup,
    count(DISTINCT kept_key) FILTER (NOT is_new) AS merge_rows_before,
    if(
        5 * rows_after_quality_filter < 3 * rows_from_bronze,
        merge_rows_before,
        count(DISTINCT kept_key)
    ) AS merge_rows_after,
    merge_rows_after - merge_rows_before AS merge_rows_inserted,
    if(5 * rows_after_quality_filter < 3 * rows_from_bronze, 'FAILED', 'SUCCESS') AS status
FROM feed_names
LEFT JOIN (
    SELECT
        source_table,
        if(reason IS NULL, merge_key, NULL) AS kept_key,
        coalesce(bronze_loaded_at > processed_until, true) AS is_new
    FROM all_candidates
    LEFT JOIN cursors USING (source_table)
) ON source_table = feed || '_raw'
GROUP BY feed
