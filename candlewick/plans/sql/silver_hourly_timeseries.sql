-- uses: chart_winners
SELECT * EXCLUDE (bronze_loaded_at) FROM chart_winners
