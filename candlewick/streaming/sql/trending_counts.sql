-- uses: trending_candidates
SELECT
    trend_run_date - days_back::INTEGER AS period_start,
    coin_id,
    count(DISTINCT source_file_path) AS appearances,
    min(trend_position) AS best_position
FROM (SELECT *, unnest(range(7)) AS days_back FROM trending_candidates WHERE reason IS NULL)
GROUP BY 1, 2
