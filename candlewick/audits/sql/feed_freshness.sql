-- uses: envelopes
SELECT
    source_table,
    bronze_loaded_at::DATE AS load_date,
    count(*) AS files,
    count(*) FILTER (delay IS NULL) AS undated_files,
    count(*) FILTER (delay > 86400) AS late_files,
    count(*) FILTER (copies > 1) AS repeated_files,
    median(delay)::DOUBLE AS median_delay_seconds,
    max(delay) AS max_delay_seconds
FROM (
    SELECT
        *,
        (
            floor(epoch(bronze_loaded_at))
            - floor(epoch(try_cast(ingestion_timestamp AS TIMESTAMPTZ)))
        )::BIGINT AS delay,
        count(*) OVER f AS copies
    FROM envelopes
    WINDOW f AS (PARTITION BY source_table, source_file_path)
    QUALIFY row_number() OVER (f ORDER BY bronze_loaded_at) = 1
)
GROUP BY 1, 2
