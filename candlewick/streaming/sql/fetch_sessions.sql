WITH fetched AS (
    SELECT DISTINCT coin_id, timezone('UTC', try_cast(ingestion_timestamp AS TIMESTAMPTZ)) AS moment
    FROM market_chart_raw
    WHERE coin_id IS NOT NULL AND moment IS NOT NULL
),
gaps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY coin_id ORDER BY moment) AS gap FROM fetched
)
SELECT coin_id, min(moment) AS first_fetch_at, max(moment) AS last_fetch_at, count(*) AS fetches
FROM (
    SELECT
        *,
        count(*) FILTER (gap > INTERVAL 36 HOURS) OVER (PARTITION BY coin_id ORDER BY moment)
            AS outages
    FROM gaps
)
GROUP BY coin_id, outages
