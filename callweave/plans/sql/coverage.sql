-- Which analyst follows which company.
SELECT transcriptpersonid AS analyst_id, companyid, count(DISTINCT keydevid) AS calls,
    min(mostimportantdateutc) AS first_date, max(mostimportantdateutc) AS last_date
FROM transcript_component
JOIN component_person USING (transcriptcomponentid)
JOIN transcript_detail USING (transcriptid)
WHERE speakertypename = 'Analysts'
    AND transcriptpersonid IS NOT NULL AND companyid IS NOT NULL AND keydevid IS NOT NULL
GROUP BY ALL
