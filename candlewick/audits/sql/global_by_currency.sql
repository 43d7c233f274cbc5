-- uses: classified_files
WITH readings AS (
    SELECT
        file_path,
        json_extract(document, '$.payload.data.total_market_cap') AS caps,
        json_extract(document, '$.payload.data.total_volume') AS volumes,
        try_cast(document ->> '$.payload.data.updated_at' AS BIGINT) AS updated_at
    FROM classified_files
    WHERE feed = 'global'
),
chosen AS (
    SELECT make_timestamp(updated_at * 1000000)::DATE AS stats_date, caps, volumes
    FROM readings
    WHERE updated_at BETWEEN -62135596800 AND 253402300799
    QUALIFY row_number() OVER (PARTITION BY stats_date ORDER BY updated_at, file_path) = 1
)
SELECT
    stats_date,
    currency,
    try_cast(json_extract(caps, currency)::VARCHAR AS DOUBLE) AS total_market_cap,
    try_cast(json_extract(volumes, currency)::VARCHAR AS DOUBLE) AS total_volume
FROM (
    SELECT *, unnest(list_distinct(list_concat(json_keys(caps), json_keys(volumes)))) AS currency
    FROM chosen
)
