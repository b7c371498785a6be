-- What becomes of each source passage, and what the graph holds of it.
-- uses: companies, calls, statements, loaded_companies, transcript_graph
WITH recent AS (
    FROM transcript_detail WHERE mostimportantdateutc >= DATE '2014-01-01'
), loaded AS (
    FROM statements SEMI JOIN loaded_companies USING (companyid)
), edges AS (
    SELECT src AS transcriptcomponentid, count(*) AS stored
    FROM transcript_graph WHERE kind = 'WAS_GIVEN_AT' GROUP BY src
)
SELECT transcriptcomponentid, transcriptid,
    CASE
        WHEN transcriptid NOT IN (SELECT transcriptid FROM transcript_detail) THEN 'unlisted'
        WHEN transcriptid NOT IN (SELECT transcriptid FROM recent) THEN 'out_of_period'
        WHEN transcriptid NOT IN (SELECT transcriptid FROM recent SEMI JOIN companies USING (companyid))
            THEN 'unknown_company'
        WHEN transcriptid NOT IN (SELECT transcriptid FROM transcript) THEN 'unpublished'
        WHEN transcriptcomponentid NOT IN (SELECT transcriptcomponentid FROM component_person) THEN 'no_speaker'
        WHEN transcriptcomponentid NOT IN (SELECT c_transcriptcomponentid FROM statements) THEN 'superseded'
        WHEN transcriptcomponentid NOT IN (SELECT c_transcriptcomponentid FROM loaded) THEN 'company_failed'
        WHEN transcriptcomponentid NOT IN (SELECT c_transcriptcomponentid FROM loaded SEMI JOIN calls USING (keydevid))
            THEN 'no_call'
        ELSE 'linked'
    END AS outcome,
    transcriptcomponentid IN (SELECT src FROM transcript_graph WHERE kind = 'Statement') AS has_node,
    coalesce(stored, 0) AS calls
FROM transcript_component LEFT JOIN edges USING (transcriptcomponentid)
