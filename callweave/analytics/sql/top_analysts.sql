-- The ten most active analysts of each industry.
-- uses: statement_context
SELECT industry,
    (row_number() OVER (PARTITION BY industry ORDER BY calls DESC, questions DESC, person_id))::INT AS analyst_rank,
    person_id, calls, companies, questions
FROM (
    SELECT industry, person_id, count(DISTINCT keydevid) AS calls, count(DISTINCT companyid) AS companies,
        count(*) AS questions
    FROM statement_context
    WHERE speaker_type = 'Analysts' AND person_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY analyst_rank <= 10
