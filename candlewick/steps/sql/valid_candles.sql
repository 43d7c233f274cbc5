-- uses: candle_candidates
SELECT * EXCLUDE (reason) FROM candle_candidates WHERE reason IS NULL
