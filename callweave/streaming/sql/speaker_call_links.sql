-- Each speaker and call, from the passages of all versions.
SELECT DISTINCT transcriptpersonid AS src, keydevid AS dst
FROM transcript_component JOIN transcript_detail USING (transcriptid)
WHERE transcriptpersonid IS NOT NULL AND keydevid IS NOT NULL AND mostimportantdateutc >= DATE '2014-01-01'
