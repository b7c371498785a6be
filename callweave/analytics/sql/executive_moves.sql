-- Executives' moves from one company to the next.
WITH sole AS (
    SELECT transcriptid FROM transcript_detail GROUP BY ALL HAVING count(DISTINCT companyid) = 1
), roles AS (
    SELECT transcriptpersonid AS person_id, companyid, min(mostimportantdateutc) AS first_date,
        max(mostimportantdateutc) AS last_date
    FROM transcript_detail
    JOIN sole USING (transcriptid)
    JOIN transcript_component USING (transcriptid)
    JOIN component_person USING (transcriptcomponentid)
    WHERE speakertypename = 'Executives'
        AND transcriptpersonid IS NOT NULL AND companyid IS NOT NULL AND mostimportantdateutc IS NOT NULL
    GROUP BY ALL
)
SELECT person_id, lag(companyid) OVER career AS from_companyid, companyid AS to_companyid,
    lag(last_date) OVER career AS left_on, first_date AS joined_on,
    (first_date - lag(last_date) OVER career)::INT AS gap_days
FROM roles
WINDOW career AS (PARTITION BY person_id ORDER BY first_date, companyid)
QUALIFY from_companyid IS NOT NULL
