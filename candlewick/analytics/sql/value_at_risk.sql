-- uses: gold_ohlc_enriched
SELECT
    coin_id,
    len(outcomes) AS observations,
    outcomes[tail] AS var_95_pct,
    list_avg(outcomes[:tail]) AS shortfall_95_pct,
    outcomes[1] AS worst_return_pct
FROM (
    SELECT coin_id, list_sort(list(daily_return_pct)) AS outcomes, (count(*) + 19) // 20 AS tail
    FROM gold_ohlc_enriched
    WHERE daily_return_pct IS NOT NULL
    GROUP BY coin_id
)
