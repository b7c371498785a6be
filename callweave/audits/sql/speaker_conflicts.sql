-- The speaker ids with several names or types.
WITH spoken AS (
    SELECT * FROM transcript_component JOIN component_person USING (transcriptcomponentid)
    WHERE transcriptpersonid IS NOT NULL
), counted AS (
    SELECT *,
        count(DISTINCT transcriptcomponentid) OVER (PARTITION BY transcriptpersonid, transcriptpersonname) AS named,
        count(DISTINCT transcriptcomponentid) OVER (PARTITION BY transcriptpersonid, speakertypename) AS typed
    FROM spoken
)
SELECT transcriptpersonid, count(DISTINCT transcriptpersonname) AS names, count(DISTINCT speakertypename) AS types,
    count(DISTINCT transcriptcomponentid) AS passages,
    any_value(transcriptpersonname ORDER BY named DESC, transcriptpersonname) AS usual_name,
    any_value(speakertypename ORDER BY typed DESC, speakertypename) AS usual_type
FROM counted
GROUP BY ALL
HAVING names > 1 OR types > 1
