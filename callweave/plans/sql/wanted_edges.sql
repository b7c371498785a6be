-- The transcript edges that each loaded company asks for, and whether their call has a node.
-- uses: participations, statements, loaded_companies, calls
SELECT *, dst IN (SELECT keydevid FROM calls) AS has_call
FROM (
    SELECT 'PARTICIPATED_IN' AS kind, companyid, c_transcriptpersonid AS src, keydevid AS dst FROM participations
    UNION ALL
    SELECT 'WAS_GIVEN_AT', companyid, c_transcriptcomponentid, keydevid FROM statements
) SEMI JOIN loaded_companies USING (companyid)
