-- uses: market_candidates
SELECT * EXCLUDE (reason) FROM market_candidates WHERE reason IS NULL
