-- Each company's five closest peers.
-- uses: coverage_overlaps
SELECT companyid, other AS peer_companyid,
    (row_number() OVER (PARTITION BY companyid ORDER BY shared / either DESC, other))::INT AS peer_rank,
    shared AS shared_analysts, shared / either AS similarity
FROM coverage_overlaps
WHERE companyid <> other
QUALIFY peer_rank <= 5
