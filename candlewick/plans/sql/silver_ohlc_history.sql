-- uses: candle_winners
SELECT * EXCLUDE (bronze_loaded_at) FROM candle_winners
