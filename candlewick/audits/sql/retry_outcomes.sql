-- uses: judged_responses
SELECT
    source_endpoint,
    run_date,
    count(*) AS calls,
    count(*) FILTER (at_once) AS first_try,
    count(*) FILTER (ever AND NOT at_once) AS recovered,
    count(*) FILTER (NOT ever) AS lost,
    sum(tries)::BIGINT AS attempts,
    sum(tries - answers)::BIGINT AS timeouts
FROM (
    SELECT
        source_endpoint,
        min(started_at)::DATE AS run_date,
        bool_or(usable AND attempt <= 1) AS at_once,
        bool_or(usable) AS ever,
        count(*) AS tries,
        count(http_status) AS answers
    FROM judged_responses
    GROUP BY pipeline_run_id, source_endpoint, coin_id
)
GROUP BY 1, 2
