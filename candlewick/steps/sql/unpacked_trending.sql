-- uses: trending_candidates
SELECT * EXCLUDE (trended_at, reason) FROM trending_candidates
