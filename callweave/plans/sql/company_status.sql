-- How the transcript load of each company ends.
-- uses: companies, statements, participations, participants
SELECT companyid,
    CASE
        WHEN companyid NOT IN (SELECT companyid FROM statements) THEN 'no_data'
        WHEN companyid IN (SELECT companyid FROM statements WHERE keydevid IS NULL) THEN 'failed'
        ELSE 'loaded'
    END AS status,
    (SELECT count(*) FROM statements s WHERE s.companyid = c.companyid) AS statements,
    (SELECT count(*) FROM participations p WHERE p.companyid = c.companyid) AS participations,
    (SELECT count(*) FROM participants p WHERE p.companyid = c.companyid) AS participants
FROM companies c
