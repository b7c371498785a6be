-- The companies whose transcripts reach the graph.
-- uses: statements
SELECT companyid FROM statements GROUP BY ALL HAVING count(*) = count(keydevid)
