-- uses: candle_candidates, candle_winners, cursors
WITH cut AS (SELECT processed_until FROM cursors WHERE source_table = 'ohlc_raw'),
t AS (SELECT * FROM candle_winners WHERE bronze_loaded_at <= (FROM cut)),
s AS (
    SELECT *
    FROM candle_candidates
    WHERE reason IS NULL AND coalesce(bronze_loaded_at > (FROM cut), true)
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, ohlc_timestamp
        ORDER BY bronze_loaded_at DESC, source_file_path DESC, position DESC
    ) = 1
)
SELECT
    coin_id,
    ohlc_timestamp,
    if(s.coin_id IS NULL, t.open_price, s.open_price) AS open_price,
    if(s.coin_id IS NULL, t.high_price, s.high_price) AS high_price,
    if(s.coin_id IS NULL, t.low_price, s.low_price) AS low_price,
    if(s.coin_id IS NULL, t.close_price, s.close_price) AS close_price,
    if(t.coin_id IS NULL, s.pipeline_run_id, t.pipeline_run_id) AS pipeline_run_id,
    CASE
        WHEN t.coin_id IS NULL THEN 'inserted'
        WHEN s.coin_id IS NULL THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM t
FULL JOIN s USING (coin_id, ohlc_timestamp)
