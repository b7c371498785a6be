-- The record of each page: large repeated payloads are stored once, with the largest page id.
WITH payloads AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
         nullif(max(page_id) OVER (PARTITION BY html), page_id) AS original
  FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND original IS NOT NULL, 'revisit', 'response') AS record_type,
       if(payload_bytes >= 1000, original, NULL) AS refers_to
FROM payloads
