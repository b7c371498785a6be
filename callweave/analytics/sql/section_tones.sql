-- The tone of each section of each call, beside that of the company's call before.
-- uses: statement_context
WITH placed AS (
    SELECT *, list_transform(regexp_extract_all(coalesce(text, ''), '[\pL\p{Nd}]+'), lambda run: lower(run)) AS words,
        min(statement_order) FILTER (speaker_type = 'Analysts') OVER (PARTITION BY keydevid) AS first_question
    FROM statement_context
    WHERE statement_order IS NOT NULL AND speaker_type IN ('Analysts', 'Executives')
), sections AS (
    SELECT keydevid,
        CASE WHEN speaker_type = 'Analysts' THEN 'questions'
            WHEN statement_order > first_question THEN 'answers' ELSE 'remarks' END AS section,
        companyid, datetime_utc, sum(len(words))::BIGINT AS terms,
        sum(len(list_filter(words, lambda w: w IN ('rose', 'improved', 'grew', 'beat', 'recovered'))))::BIGINT AS positive,
        sum(len(list_filter(words, lambda w: w IN ('fell', 'slipped', 'missed', 'weaker', 'tough'))))::BIGINT AS negative
    FROM placed
    GROUP BY ALL
)
SELECT * EXCLUDE (datetime_utc), (positive - negative) / nullif(positive + negative, 0) AS tone,
    lag(tone) OVER (PARTITION BY companyid, section ORDER BY datetime_utc NULLS LAST, keydevid)
        * if(datetime_utc IS NULL, NULL, 1) AS previous_tone
FROM sections
