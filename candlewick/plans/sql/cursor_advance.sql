-- uses: envelopes, cursors
SELECT
    source_table,
    greatest(offer, processed_until) AS last_processed_ts,
    CASE
        WHEN processed_until IS NULL THEN 'inserted'
        WHEN offer > processed_until THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM cursors
FULL JOIN (SELECT source_table, max(bronze_loaded_at) AS offer FROM envelopes GROUP BY ALL)
    USING (source_table)
