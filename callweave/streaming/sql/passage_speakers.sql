-- Each passage with each of its distinct speaker rows.
SELECT DISTINCT transcriptcomponentid, transcriptpersonname, speakertypename, transcriptid, transcriptpersonid
FROM transcript_component JOIN component_person USING (transcriptcomponentid)
