-- uses: envelopes, chart_candidates, chart_arrivals
SELECT
    bronze_loaded_at,
    coalesce(offered, 0) AS keys_offered,
    coalesce(inserted, 0) AS rows_inserted,
    keys_offered - rows_inserted AS keys_ignored,
    coalesce(late, 0) AS rows_late,
    (sum(rows_inserted) OVER (ORDER BY bronze_loaded_at) - rows_inserted)::BIGINT AS rows_before,
    rows_before + rows_inserted AS rows_after
FROM (SELECT DISTINCT bronze_loaded_at FROM envelopes WHERE source_table = 'market_chart_raw')
LEFT JOIN (
    SELECT bronze_loaded_at, count(DISTINCT (coin_id, hour_timestamp)) AS offered
    FROM chart_candidates
    WHERE reason IS NULL
    GROUP BY ALL
) USING (bronze_loaded_at)
LEFT JOIN (
    SELECT bronze_loaded_at, count(*) AS inserted, count(*) FILTER (is_late) AS late
    FROM chart_arrivals
    GROUP BY ALL
) USING (bronze_loaded_at)
