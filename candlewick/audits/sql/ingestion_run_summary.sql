-- uses: judged_responses
SELECT
    pipeline_run_id,
    min(started_at) AS run_timestamp_utc,
    coalesce(
        json_array_length(max_by(body, response_id) FILTER (usable AND feed = 'coins_markets')), 0
    )::BIGINT AS coins_collected,
    count(DISTINCT coin_id) FILTER (usable AND feed = 'ohlc') AS ohlc_files_saved,
    count(DISTINCT coin_id) FILTER (usable AND feed = 'market_chart') AS market_chart_files,
    bool_or(usable AND feed = 'trending') AS trending_saved,
    bool_or(usable AND feed = 'global') AS global_saved,
    count(*) AS attempts,
    count(*) FILTER (NOT usable) AS failed_attempts,
    count(*) FILTER (http_status = 429) AS rate_limited
FROM judged_responses
GROUP BY pipeline_run_id
