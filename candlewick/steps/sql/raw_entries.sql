SELECT DISTINCT ON (1, 2, 3)
    timezone('UTC', bronze_loaded_at) AS bronze_loaded_at, source_file_path, position, raw
FROM (
    SELECT *, unnest(payload.coins) AS raw, generate_subscripts(payload.coins, 1)::INTEGER - 1 AS position
    FROM trending_raw
)
