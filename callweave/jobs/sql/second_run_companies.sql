-- The companies that a second run selects, and what it loads for them.
-- uses: company_status, logged_failures, wanted_edges
WITH flagged AS (
    SELECT companyid, status, companyid > 1452296 AS pending,
        companyid IN (SELECT companyid FROM logged_failures WHERE attempt = 1) AS listed
    FROM company_status
)
SELECT companyid,
    CASE WHEN pending AND listed THEN 'both' WHEN listed THEN 'retry' ELSE 'resume' END AS reason,
    status,
    count(*) FILTER (kind = 'WAS_GIVEN_AT') AS statements,
    count(*) FILTER (kind = 'WAS_GIVEN_AT' AND has_call) AS statement_edges,
    count(*) FILTER (kind = 'PARTICIPATED_IN' AND has_call) AS participation_edges
FROM flagged LEFT JOIN wanted_edges USING (companyid)
WHERE pending OR listed
GROUP BY ALL
