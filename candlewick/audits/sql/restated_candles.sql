-- uses: candle_candidates
SELECT
    coin_id,
    ohlc_timestamp,
    count(*) AS deliveries,
    count(DISTINCT (open_price, high_price, low_price, close_price)) AS versions,
    first(close_price ORDER BY bronze_loaded_at, source_file_path, position) AS first_close,
    last(close_price ORDER BY bronze_loaded_at, source_file_path, position) AS last_close,
    min(bronze_loaded_at) AS first_loaded_at,
    max(bronze_loaded_at) AS last_loaded_at
FROM candle_candidates
WHERE reason IS NULL
GROUP BY 1, 2
HAVING versions > 1
