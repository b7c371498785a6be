-- The companies connected by chains of shared executives.
WITH RECURSIVE roles AS (
    SELECT DISTINCT companyid, transcriptpersonid
    FROM transcript_detail
    JOIN transcript_component USING (transcriptid)
    JOIN component_person USING (transcriptcomponentid)
    WHERE speakertypename = 'Executives' AND companyid IS NOT NULL
), links AS (
    SELECT DISTINCT a.companyid, b.companyid AS other FROM roles a JOIN roles b USING (transcriptpersonid)
), reach(companyid, origin) AS (
    SELECT DISTINCT companyid, companyid FROM transcript_detail WHERE companyid IS NOT NULL
    UNION
    SELECT other, origin FROM reach JOIN links USING (companyid) WHERE origin < other
)
SELECT companyid, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY companyid
