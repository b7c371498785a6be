-- The speaker ids connected by chains of equal names at one company.
WITH RECURSIVE sightings AS (
    SELECT DISTINCT transcriptpersonid AS person_id, companyid,
        trim(regexp_replace(lower(transcriptpersonname), '[ \t\r\n]+', ' ', 'g'), ' ') AS name
    FROM transcript_detail
    JOIN transcript_component USING (transcriptid)
    JOIN component_person USING (transcriptcomponentid)
    WHERE transcriptpersonid IS NOT NULL AND companyid IS NOT NULL AND name <> ''
), links AS (
    SELECT DISTINCT a.person_id, b.person_id AS other FROM sightings a JOIN sightings b USING (companyid, name)
), reach(person_id, origin) AS (
    SELECT DISTINCT person_id, person_id FROM sightings
    UNION
    SELECT other, origin FROM reach JOIN links USING (person_id) WHERE origin < other
)
SELECT person_id, min(origin) AS canonical_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY person_id
