-- uses: market_winners
SELECT * EXCLUDE (bronze_loaded_at) FROM market_winners
