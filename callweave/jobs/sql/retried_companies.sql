-- The companies that fail, after a load and one retry on the same sources.
-- uses: statements, loaded_companies, transcript_graph
SELECT companyid, 1 AS retries, 'failed' AS status, count(*) AS statements, count(src) AS linked,
    count(*) - count(keydevid) AS without_call, 0::BIGINT AS bad_values
FROM (FROM statements ANTI JOIN loaded_companies USING (companyid))
LEFT JOIN (SELECT src, dst FROM transcript_graph WHERE kind = 'WAS_GIVEN_AT')
    ON src = c_transcriptcomponentid AND dst = keydevid
GROUP BY companyid
