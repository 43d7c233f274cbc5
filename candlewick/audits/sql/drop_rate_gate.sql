-- uses: envelopes, all_candidates
SELECT
    source_table,
    bronze_loaded_at,
    count(position) AS rows_before,
    count(position) FILTER (reason IS NULL) AS rows_after,
    (rows_before - rows_after) / nullif(rows_before, 0) AS drop_fraction,
    CASE
        WHEN rows_before = 0 THEN 'EMPTY'
        WHEN 5 * rows_after < 3 * rows_before THEN 'FAIL'
        ELSE 'PASS'
    END AS status
FROM (SELECT DISTINCT source_table, bronze_loaded_at FROM envelopes)
LEFT JOIN all_candidates USING (source_table, bronze_loaded_at)
GROUP BY 1, 2
