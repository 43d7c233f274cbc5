-- uses: candle_winners, gold_ohlc_enriched, cursors
WITH cut AS (SELECT processed_until FROM cursors WHERE source_table = 'ohlc_raw'),
published AS (
    SELECT
        coin_id,
        ohlc_timestamp,
        avg(close_price) OVER (c RANGE INTERVAL 7 DAYS PRECEDING) AS old_avg_7d,
        avg(close_price) OVER (c RANGE INTERVAL 30 DAYS PRECEDING) AS old_avg_30d,
        (close_price - lag(close_price) OVER c) / nullif(lag(close_price) OVER c, 0) * 100
            AS old_return_pct
    FROM candle_winners
    WHERE bronze_loaded_at <= (FROM cut)
    WINDOW c AS (PARTITION BY coin_id ORDER BY ohlc_timestamp)
)
SELECT
    coin_id, ohlc_timestamp,
    old_avg_7d, rolling_7day_avg_close AS new_avg_7d,
    old_avg_30d, rolling_30day_avg_close AS new_avg_30d,
    old_return_pct, daily_return_pct AS new_return_pct
FROM published p
JOIN gold_ohlc_enriched USING (coin_id, ohlc_timestamp)
WHERE EXISTS (
    FROM candle_winners w
    WHERE w.coin_id = p.coin_id
        AND w.ohlc_timestamp < p.ohlc_timestamp
        AND w.bronze_loaded_at > (FROM cut)
)
