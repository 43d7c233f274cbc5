SELECT
    timezone('UTC', try_cast(ingestion_timestamp AS TIMESTAMPTZ)) AS trended_at,
    trended_at::DATE AS trend_run_date,
    try_cast(e.item.score::HUGEINT + 1 AS INTEGER) AS trend_position,
    e.item.id AS coin_id,
    e.item.name AS coin_name,
    upper(e.item.symbol) AS coin_symbol,
    try_cast(e.item.market_cap_rank AS INTEGER) AS market_cap_rank,
    if(isfinite(e.item.data.price), e.item.data.price, NULL) AS coin_price,
    if(
        isfinite(e.item.data.price_change_percentage_24h.usd),
        e.item.data.price_change_percentage_24h.usd,
        NULL
    ) AS price_change_24h_percent,
    pipeline_run_id,
    timezone('UTC', bronze_loaded_at) AS bronze_loaded_at,
    source_file_path,
    position,
    CASE
        WHEN coin_id IS NULL THEN 'no_id'
        WHEN trended_at IS NULL THEN 'no_time'
        WHEN coin_name IS NULL THEN 'no_name'
        WHEN coalesce(trend_position, 0) < 1 THEN 'bad_position'
    END AS reason
FROM (
    SELECT
        * EXCLUDE (payload),
        unnest(payload.coins) AS e,
        generate_subscripts(payload.coins, 1)::INTEGER - 1 AS position
    FROM trending_raw
)
