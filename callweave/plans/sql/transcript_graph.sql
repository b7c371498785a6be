-- The nodes and edges made from the transcripts.
-- uses: participants, statements, loaded_companies, wanted_edges
SELECT 'Participant' AS kind, c_transcriptpersonid AS src, c_transcriptpersonid AS dst,
    arg_max(transcriptpersonname, companyid) AS name, arg_max(speakertypename, companyid) AS description
FROM participants SEMI JOIN loaded_companies USING (companyid)
GROUP BY c_transcriptpersonid
UNION ALL BY NAME
SELECT DISTINCT 'Statement' AS kind, c_transcriptcomponentid AS src, c_transcriptcomponentid AS dst,
    transcriptpersonname AS name, componenttext AS text, c_componentorder AS statement_order
FROM statements SEMI JOIN loaded_companies USING (companyid)
UNION ALL BY NAME
SELECT DISTINCT kind, src, dst FROM wanted_edges WHERE has_call
