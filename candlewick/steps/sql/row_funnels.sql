-- uses: all_candidates, feed_names
SELECT
    source_table,
    count(position) AS rows_from_bronze,
    count(position) FILTER (reason IS NULL) AS rows_after_quality_filter,
    count(DISTINCT merge_key) FILTER (reason IS NULL) AS rows_after_dedup
FROM (SELECT feed || '_raw' AS source_table FROM feed_names)
LEFT JOIN all_candidates USING (source_table)
GROUP BY source_table
