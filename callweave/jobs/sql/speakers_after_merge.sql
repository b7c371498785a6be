-- The speakers and their calls after a load and a merge as of 2020, and a load of everything since.
-- uses: companies, newest_passages, call_candidates
-- uses before 2020: companies, statements, loaded_companies, identity_groups, calls
WITH known AS (
    SELECT companyid FROM companies UNION SELECT companyid FROM earlier_companies
), later AS (
    FROM newest_passages SEMI JOIN known USING (companyid)
    WHERE copy = 1
    QUALIFY bool_and(keydevid IS NOT NULL) OVER (PARTITION BY companyid)
), stored_calls AS (
    SELECT keydevid FROM earlier_calls
    UNION
    SELECT keydevid FROM call_candidates SEMI JOIN known USING (companyid)
    WHERE keydevid IS NOT NULL AND headline IS NOT NULL
        AND coalesce(regexp_full_match(mostimportanttimeutc, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'), true)
), spoken AS (
    SELECT *, coalesce(canonical_id, c_transcriptpersonid) AS survivor
    FROM (
        SELECT *, 1 AS run_no FROM earlier_statements SEMI JOIN earlier_loaded_companies USING (companyid)
        UNION ALL BY NAME
        SELECT *, 2 AS run_no FROM later
    ) LEFT JOIN earlier_identity_groups ON person_id = c_transcriptpersonid
    WHERE c_transcriptpersonid IS NOT NULL AND transcriptpersonname IS NOT NULL AND speakertypename IS NOT NULL
)
SELECT 'Participant' AS kind, survivor AS src, survivor AS dst, transcriptpersonname AS name,
    speakertypename AS description, min(run_no) OVER (PARTITION BY survivor) AS run_no,
    coalesce(group_size - 1, 0) AS aliases
FROM spoken
QUALIFY row_number() OVER (
    PARTITION BY survivor ORDER BY spoken.run_no DESC, companyid DESC, transcriptid, c_transcriptcomponentid
) = 1
UNION ALL
SELECT 'PARTICIPATED_IN', survivor, keydevid, NULL, NULL, min(run_no), NULL
FROM spoken
WHERE keydevid IN (SELECT keydevid FROM earlier_calls) OR run_no = 2 AND keydevid IN (FROM stored_calls)
GROUP BY survivor, keydevid
