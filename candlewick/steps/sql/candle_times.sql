-- uses: candle_candidates, raw_candles
SELECT
    bronze_loaded_at, source_file_path, position,
    raw[1] AS raw_epoch_ms,
    ohlc_timestamp, ohlc_date
FROM candle_candidates JOIN raw_candles USING (bronze_loaded_at, source_file_path, position)
