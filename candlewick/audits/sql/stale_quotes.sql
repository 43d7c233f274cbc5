SELECT
    id AS coin_id,
    count(*) AS quotes,
    count(*) FILTER (age > 3600) AS stale_quotes,
    max(age) AS oldest_seconds,
    timezone('UTC', max(fetched_at) FILTER (age > 3600)) AS last_stale_at
FROM (
    SELECT DISTINCT
        source_file_path,
        place,
        q.id,
        try_cast(ingestion_timestamp AS TIMESTAMPTZ) AS fetched_at,
        (floor(epoch(fetched_at)) - floor(epoch(try_cast(q.last_updated AS TIMESTAMPTZ))))::BIGINT
            AS age
    FROM (
        SELECT *, unnest(payload) AS q, generate_subscripts(payload, 1) AS place
        FROM coins_markets_raw
    )
)
WHERE id IS NOT NULL AND age IS NOT NULL
GROUP BY 1
HAVING stale_quotes > 0
