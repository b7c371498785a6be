-- The Participant nodes after the first attempt's failures are replayed.
-- uses: transcript_graph, participants, loaded_companies, logged_failures
WITH last_writes AS (
    SELECT c_transcriptpersonid AS src, companyid, transcriptpersonname, speakertypename
    FROM participants JOIN loaded_companies USING (companyid) JOIN logged_failures USING (companyid)
    WHERE attempt = 1
    QUALIFY line_no = max(line_no) OVER (PARTITION BY c_transcriptpersonid)
)
SELECT src AS c_transcriptpersonid, coalesce(transcriptpersonname, g.name) AS name,
    coalesce(speakertypename, g.description) AS description, companyid AS written_by,
    coalesce(transcriptpersonname <> g.name OR speakertypename <> g.description, false) AS changed
FROM transcript_graph g LEFT JOIN last_writes USING (src)
WHERE kind = 'Participant'
