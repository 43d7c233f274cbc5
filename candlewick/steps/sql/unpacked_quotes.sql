-- uses: market_candidates
SELECT * EXCLUDE (reason) FROM market_candidates
