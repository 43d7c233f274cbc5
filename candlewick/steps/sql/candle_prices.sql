-- uses: candle_candidates, raw_candles
SELECT
    bronze_loaded_at, source_file_path, position,
    raw[2] AS raw_open_price, raw[3] AS raw_high_price, raw[4] AS raw_low_price,
    raw[5] AS raw_close_price, len(raw)::INTEGER AS raw_length,
    open_price, high_price, low_price, close_price
FROM candle_candidates JOIN raw_candles USING (bronze_loaded_at, source_file_path, position)
