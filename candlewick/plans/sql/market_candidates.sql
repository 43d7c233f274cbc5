SELECT
    q.id AS coin_id,
    upper(q.symbol) AS symbol,
    q.name AS name,
    quoted_at::DATE AS snapshot_date,
    quoted_at AS snapshot_timestamp,
    if(isfinite(q.current_price), q.current_price, NULL) AS current_price_usd,
    try_cast(trunc(q.market_cap) AS BIGINT) AS market_cap_usd,
    try_cast(q.market_cap_rank AS INTEGER) AS market_cap_rank,
    coalesce(try_cast(trunc(q.total_volume) AS BIGINT), 0) AS total_volume_24h_usd,
    if(isfinite(q.high_24h), q.high_24h, NULL) AS high_24h_usd,
    if(isfinite(q.low_24h), q.low_24h, NULL) AS low_24h_usd,
    if(isfinite(q.price_change_24h), q.price_change_24h, NULL) AS price_change_24h_usd,
    if(isfinite(q.price_change_percentage_24h), q.price_change_percentage_24h, NULL)
        AS price_change_pct_24h,
    if(isfinite(q.circulating_supply), q.circulating_supply, NULL) AS circulating_supply,
    if(isfinite(q.total_supply), q.total_supply, NULL) AS total_supply,
    if(isfinite(q.ath), q.ath, NULL) AS ath_usd,
    timezone('UTC', try_cast(q.ath_date AS TIMESTAMPTZ))::DATE AS ath_date,
    pipeline_run_id,
    timezone('UTC', bronze_loaded_at) AS bronze_loaded_at,
    source_file_path,
    position,
    CASE
        WHEN coin_id IS NULL THEN 'no_id'
        WHEN quoted_at IS NULL THEN 'no_time'
        WHEN coalesce(current_price_usd, 0) <= 0 THEN 'bad_price'
        WHEN coalesce(market_cap_usd, 0) <= 0 THEN 'bad_cap'
        WHEN price_change_pct_24h NOT BETWEEN -10000 AND 10000 THEN 'bad_change'
    END AS reason
FROM (
    SELECT *, timezone('UTC', try_cast(q.last_updated AS TIMESTAMPTZ)) AS quoted_at
    FROM (
        SELECT
            * EXCLUDE (payload),
            unnest(payload) AS q,
            generate_subscripts(payload, 1)::INTEGER - 1 AS position
        FROM coins_markets_raw
    )
)
