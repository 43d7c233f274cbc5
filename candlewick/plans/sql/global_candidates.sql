SELECT
    read_at::DATE AS stats_date,
    read_at AS stats_timestamp,
    if(isfinite(d.total_market_cap.usd), d.total_market_cap.usd, NULL) AS total_market_cap_usd,
    if(isfinite(d.total_volume.usd), d.total_volume.usd, NULL) AS total_volume_24h_usd,
    if(isfinite(d.market_cap_percentage.btc), d.market_cap_percentage.btc, NULL)
        AS btc_dominance_pct,
    if(isfinite(d.market_cap_percentage.eth), d.market_cap_percentage.eth, NULL)
        AS eth_dominance_pct,
    try_cast(d.active_cryptocurrencies AS INTEGER) AS active_cryptos,
    if(
        isfinite(d.market_cap_change_percentage_24h_usd),
        d.market_cap_change_percentage_24h_usd,
        NULL
    ) AS market_cap_change_pct_24h,
    pipeline_run_id,
    timezone('UTC', bronze_loaded_at) AS bronze_loaded_at,
    source_file_path,
    0 AS position,
    CASE
        WHEN read_at IS NULL THEN 'no_time'
        WHEN coalesce(total_market_cap_usd, 0) <= 0 THEN 'bad_cap'
        WHEN btc_dominance_pct NOT BETWEEN 0 AND 100 THEN 'bad_dominance'
        WHEN active_cryptos < 1 THEN 'bad_count'
    END AS reason
FROM (
    SELECT
        *,
        payload.data AS d,
        CASE WHEN payload.data.updated_at BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(payload.data.updated_at * 1000000) END AS read_at
    FROM global_raw
)
