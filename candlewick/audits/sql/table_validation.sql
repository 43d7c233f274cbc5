-- uses: classified_files, feed_names
SELECT
    timezone('UTC', modified_at)::DATE AS arrival_date,
    wanted || '_raw' AS source_table,
    count(*) FILTER (feed = wanted AND f.status IN ('ok', 'broken')) AS row_count,
    concat_ws(
        ',',
        if(bool_or('ingestion_timestamp' IN present), NULL, 'ingestion_timestamp'),
        if(bool_or('pipeline_run_id' IN present), NULL, 'pipeline_run_id'),
        if(bool_or('source_endpoint' IN present), NULL, 'source_endpoint')
    ) AS missing_cols,
    if(row_count > 0 AND missing_cols = '', 'PASS', 'FAIL') AS status
FROM (
    SELECT c.*, n.feed AS wanted, if(c.feed = n.feed, json_keys(document), NULL) AS present
    FROM classified_files c, feed_names n
) f
GROUP BY 1, 2
