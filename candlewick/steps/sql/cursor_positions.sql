-- uses: envelopes, cursors, feed_names
SELECT
    source_table,
    processed_until AS last_processed_ts,
    count(bronze_loaded_at) FILTER (coalesce(bronze_loaded_at > processed_until, true))
        AS rows_waiting
FROM (SELECT feed || '_raw' AS source_table FROM feed_names)
LEFT JOIN cursors USING (source_table)
LEFT JOIN envelopes USING (source_table)
GROUP BY 1, 2
