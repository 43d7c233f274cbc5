-- uses: candle_winners, cursors
SELECT w.* EXCLUDE (bronze_loaded_at)
FROM candle_winners w
LEFT JOIN cursors ON source_table = 'ohlc_raw'
WHERE coalesce(bronze_loaded_at > processed_until, true)
