-- The passages that get a predicted speaker type: the held-out ones and those without a clear type.
SELECT transcriptcomponentid,
    transcriptid IN (SELECT transcriptid FROM transcript_detail WHERE mostimportantdateutc >= DATE '2022-01-01')
        AS held_out,
    if(count(DISTINCT speakertypename) = 1, min(speakertypename), NULL) AS actual_type
FROM transcript_component LEFT JOIN component_person USING (transcriptcomponentid)
WHERE componenttext IS NOT NULL
GROUP BY transcriptcomponentid, held_out
HAVING held_out OR actual_type IS NULL
