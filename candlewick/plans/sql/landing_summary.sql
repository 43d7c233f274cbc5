-- uses: judged_responses, landing_ingest
SELECT
    coalesce(feed, 'unknown') AS feed,
    (SELECT count(*) FROM landing_ingest l WHERE l.source_endpoint = r.feed) AS files_saved,
    count(*) FILTER (NOT usable) AS failed_calls
FROM judged_responses r
GROUP BY r.feed
