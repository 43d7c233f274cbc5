-- uses: chart_candidates
SELECT * EXCLUDE (reason) FROM chart_candidates
