-- The calls once the closed companies are deleted for good and the sources have been loaded again.
-- uses: call_candidates, calls, statements, loaded_companies
WITH closed AS (
    SELECT companyid FROM company_profile WHERE companystatustypeid != 1
), owners AS (
    SELECT keydevid, min(companyid) AS companyid
    FROM call_candidates ANTI JOIN closed USING (companyid) WHERE reason IS NULL GROUP BY keydevid
), linked AS (
    SELECT keydevid, count(DISTINCT c_transcriptcomponentid) AS statements
    FROM (FROM statements SEMI JOIN loaded_companies USING (companyid)) s JOIN calls c USING (keydevid)
    WHERE s.companyid NOT IN (FROM closed) OR c.companyid NOT IN (FROM closed)
    GROUP BY keydevid
)
SELECT keydevid, o.companyid, nullif(c.companyid, o.companyid) AS former_companyid,
    coalesce(linked.statements, 0) AS statements
FROM owners o JOIN calls c USING (keydevid) LEFT JOIN linked USING (keydevid)
