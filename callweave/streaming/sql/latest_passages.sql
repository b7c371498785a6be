-- The newest passage at each position of each call.
SELECT keydevid, componentorder, transcriptid, transcriptcomponentid, transcriptpersonid, componenttext
FROM transcript_component
JOIN transcript USING (transcriptid)
JOIN transcript_detail USING (transcriptid)
JOIN component_person USING (transcriptcomponentid)
WHERE keydevid IS NOT NULL AND mostimportantdateutc >= DATE '2014-01-01'
QUALIFY row_number() OVER (
    PARTITION BY keydevid, componentorder ORDER BY transcriptid DESC, transcriptcomponentid
) = 1
