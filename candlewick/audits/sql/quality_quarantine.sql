-- uses: all_candidates
SELECT * EXCLUDE (coin_id, key_time, merge_key) FROM all_candidates WHERE reason IS NOT NULL
