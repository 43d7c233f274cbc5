SELECT
    coin_id,
    CASE WHEN trunc(price[1] / 1000) BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(trunc(price[1] / 1000)::BIGINT * 1000000) END AS hour_timestamp,
    if(isfinite(price[2]), price[2], NULL) AS price_usd,
    try_cast(trunc(cap[2]) AS BIGINT) AS market_cap_usd,
    try_cast(trunc(volume[2]) AS BIGINT) AS volume_usd,
    timezone('UTC', bronze_loaded_at) AS bronze_loaded_at,
    source_file_path,
    position,
    CASE
        WHEN coin_id IS NULL THEN 'no_id'
        WHEN hour_timestamp IS NULL THEN 'no_time'
        WHEN coalesce(price_usd, 0) <= 0 THEN 'bad_price'
        WHEN volume_usd < 0 THEN 'bad_volume'
    END AS reason
FROM (
    SELECT
        * EXCLUDE (payload),
        unnest(payload.prices) AS price,
        unnest(payload.market_caps) AS cap,
        unnest(payload.total_volumes) AS volume,
        generate_subscripts(payload.prices, 1)::INTEGER - 1 AS position,
        len(payload.market_caps) AS caps,
        len(payload.total_volumes) AS volumes
    FROM market_chart_raw
)
WHERE position < caps AND position < volumes
