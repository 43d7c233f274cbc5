SELECT
    coin_id,
    series,
    CASE WHEN trunc(point[1] / 1000) BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(trunc(point[1] / 1000)::BIGINT * 1000000) END AS point_timestamp,
    if(isfinite(point[2]), point[2], NULL) AS value,
    timezone('UTC', bronze_loaded_at) AS bronze_loaded_at,
    source_file_path,
    position
FROM (
    SELECT
        * EXCLUDE (points),
        unnest(points) AS point,
        generate_subscripts(points, 1)::INTEGER - 1 AS position
    FROM (
        SELECT
            * EXCLUDE (payload),
            unnest(['prices', 'market_caps', 'total_volumes']) AS series,
            unnest([payload.prices, payload.market_caps, payload.total_volumes]) AS points
        FROM market_chart_raw
    )
)
