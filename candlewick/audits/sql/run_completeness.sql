-- uses: envelopes
WITH listed AS (
    SELECT pipeline_run_id, list_distinct(list(q.id)) AS coins
    FROM (SELECT pipeline_run_id, unnest(payload) AS q FROM coins_markets_raw)
    GROUP BY ALL
),
runs AS (
    SELECT
        pipeline_run_id,
        list_distinct(list(if(source_table = 'ohlc_raw', coin_id, NULL))) AS with_candles,
        list_distinct(list(if(source_table = 'market_chart_raw', coin_id, NULL))) AS with_charts,
        list(DISTINCT source_table) AS sources
    FROM envelopes
    WHERE pipeline_run_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    pipeline_run_id,
    len(ids) AS coins_listed,
    len(list_filter(ids, lambda id: id NOT IN with_candles)) AS missing_ohlc,
    len(list_filter(ids, lambda id: id NOT IN with_charts)) AS missing_chart,
    len(list_filter(list_distinct(with_candles || with_charts), lambda id: id NOT IN ids))
        AS unlisted_coins,
    'coins_markets_raw' IN sources AS has_markets,
    'trending_raw' IN sources AS has_trending,
    'global_raw' IN sources AS has_global
FROM (SELECT *, coalesce(coins, []) AS ids FROM runs LEFT JOIN listed USING (pipeline_run_id))
