SELECT
    coin_id,
    CASE WHEN trunc(c[1] / 1000) BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(trunc(c[1] / 1000)::BIGINT * 1000000) END AS ohlc_timestamp,
    ohlc_timestamp::DATE AS ohlc_date,
    if(isfinite(c[2]), c[2], NULL) AS open_price,
    if(isfinite(c[3]), c[3], NULL) AS high_price,
    if(isfinite(c[4]), c[4], NULL) AS low_price,
    if(isfinite(c[5]), c[5], NULL) AS close_price,
    pipeline_run_id,
    timezone('UTC', bronze_loaded_at) AS bronze_loaded_at,
    source_file_path,
    position,
    CASE
        WHEN coin_id IS NULL THEN 'no_id'
        WHEN ohlc_timestamp IS NULL THEN 'no_time'
        WHEN coalesce(open_price, -1) < 0 THEN 'bad_open'
        WHEN coalesce(close_price, -1) < 0 THEN 'bad_close'
        WHEN high_price < low_price THEN 'high_below_low'
    END AS reason
FROM (
    SELECT
        * EXCLUDE (payload),
        unnest(payload) AS c,
        generate_subscripts(payload, 1)::INTEGER - 1 AS position
    FROM ohlc_raw
)
