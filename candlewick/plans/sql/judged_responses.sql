-- uses: feed_names
SELECT
    *,
    source_endpoint IN ('ohlc', 'market_chart') AS per_coin,
    coalesce(
        http_status = 200
        AND feed IS NOT NULL
        AND json_type(try_cast(body AS JSON)) IN ('OBJECT', 'ARRAY')
        AND (NOT per_coin OR regexp_full_match(coin_id, '[A-Za-z0-9-]+')),
        false
    ) AS usable,
    timezone('UTC', run_started_at) AS started_at
FROM api_responses
LEFT JOIN feed_names ON feed = source_endpoint
