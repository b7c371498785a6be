-- The exact count of every two-word phrase that analysts use, with its year's total.
WITH questions AS (
    SELECT year, regexp_extract_all(componenttext, '[\pL\p{Nd}]+') AS runs
    FROM transcript_component
    JOIN (SELECT transcriptid, year(min(mostimportantdateutc))::INT AS year FROM transcript_detail GROUP BY ALL)
        USING (transcriptid)
    WHERE year IS NOT NULL AND transcriptcomponentid IN (
        SELECT transcriptcomponentid FROM component_person WHERE speakertypename = 'Analysts'
    )
), phrases AS (
    SELECT year, unnest([lower(runs[i] || ' ' || runs[i + 1]) FOR i IN range(1, len(runs))]) AS phrase
    FROM questions
)
SELECT year, phrase, count(*) AS occurrences, (sum(count(*)) OVER (PARTITION BY year))::BIGINT AS total
FROM phrases
GROUP BY year, phrase
