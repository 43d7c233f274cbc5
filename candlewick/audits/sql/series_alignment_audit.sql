SELECT *
FROM (
    SELECT DISTINCT
        source_file_path,
        timezone('UTC', bronze_loaded_at) AS bronze_loaded_at,
        coin_id,
        coalesce(len(payload.prices), 0)::INTEGER AS price_points,
        coalesce(len(payload.market_caps), 0)::INTEGER AS cap_points,
        coalesce(len(payload.total_volumes), 0)::INTEGER AS volume_points,
        least(price_points, cap_points, volume_points) AS aligned_points,
        len(list_filter(
            list_zip(payload.prices, payload.market_caps, payload.total_volumes)[:aligned_points],
            lambda points: list_unique(
                list_filter([points[1][1], points[2][1], points[3][1]], lambda ms: isfinite(ms))
            ) > 1
        ))::INTEGER AS mismatched_points
    FROM market_chart_raw
)
WHERE price_points <> cap_points OR cap_points <> volume_points OR mismatched_points > 0
