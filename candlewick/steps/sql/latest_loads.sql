-- uses: envelopes, feed_names
SELECT feed || '_raw' AS source_table, max(bronze_loaded_at) AS latest_load
FROM feed_names
LEFT JOIN envelopes e ON e.source_table = feed || '_raw'
GROUP BY feed
