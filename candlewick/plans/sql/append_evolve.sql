-- uses: classified_files
SELECT
    file_path AS source_file_path,
    position,
    if((document ->> 'schema_version') = '1.0', 1, 2) AS append_number,
    document ->> 'collector_region' AS collector_region,
    item ->> 'id' AS coin_id,
    try_cast(item ->> 'market_cap' AS DOUBLE) AS market_cap,
    try_cast(item ->> 'max_supply' AS DOUBLE) AS max_supply
FROM (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INTEGER - 1 AS position
    FROM (
        SELECT file_path, document, json_extract(document, '$.payload[*]') AS items
        FROM classified_files
        WHERE feed = 'coins_markets'
    )
)
