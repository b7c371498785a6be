-- The speakers and their edges after each identity group has become one node.
-- uses: transcript_graph, statement_links, identity_groups, statements, loaded_companies
WITH ids AS (
    SELECT src AS old_id, coalesce(canonical_id, src) AS new_id
    FROM transcript_graph LEFT JOIN identity_groups ON person_id = src
    WHERE kind = 'Participant'
), descriptions AS (
    SELECT DISTINCT ON (new_id) new_id, transcriptpersonname AS name, speakertypename AS description
    FROM statements SEMI JOIN loaded_companies USING (companyid) JOIN ids ON old_id = c_transcriptpersonid
    WHERE transcriptpersonname IS NOT NULL AND speakertypename IS NOT NULL
    ORDER BY new_id, companyid DESC, transcriptid, c_transcriptcomponentid
)
SELECT 'Participant' AS kind, new_id AS src, new_id AS dst, name, description, count(*) AS merged_from
FROM ids JOIN descriptions USING (new_id) GROUP BY ALL
UNION ALL
SELECT kind, new_id, dst, NULL, NULL, count(*)
FROM transcript_graph JOIN ids ON old_id = src WHERE kind = 'PARTICIPATED_IN' GROUP BY ALL
UNION ALL
SELECT kind, src, new_id, NULL, NULL, count(*)
FROM statement_links JOIN ids ON old_id = dst
WHERE kind = 'SPOKEN_BY' AND src IN (SELECT src FROM transcript_graph WHERE kind = 'Statement')
GROUP BY ALL
