WITH payloads AS (
  SELECT DISTINCT page_id, url, coalesce(html, '') AS html FROM pages
), judged AS (
  SELECT *, CASE WHEN strlen(html) >= 100
                 THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
  FROM payloads
)
SELECT page_id, strlen(html) AS payload_bytes, sha256(html) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM judged
