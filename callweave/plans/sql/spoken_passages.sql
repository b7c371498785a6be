-- Every combination of a listing, a passage and a speaker row, before any choice.
SELECT companyid, keydevid, transcriptid, componentorder AS c_componentorder,
    transcriptcomponentid AS c_transcriptcomponentid, transcriptid AS c_transcriptid,
    transcriptpersonid AS c_transcriptpersonid, transcriptpersonname, speakertypename, componenttext
FROM transcript_detail
JOIN transcript USING (transcriptid)
JOIN transcript_component USING (transcriptid)
JOIN component_person USING (transcriptcomponentid)
WHERE mostimportantdateutc >= DATE '2014-01-01'
