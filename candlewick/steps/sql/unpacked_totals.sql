-- uses: global_candidates
SELECT * EXCLUDE (reason) FROM global_candidates
