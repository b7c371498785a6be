-- The source keys that occur more than once.
SELECT rule, key_value, count(*) AS copies
FROM (
    SELECT 'listing' AS rule, transcriptid || '/' || companyid AS key_value FROM transcript_detail
    UNION ALL
    SELECT 'call_owner', keydevid::TEXT FROM transcript_detail WHERE companyid IS NOT NULL
    GROUP BY keydevid, companyid
    UNION ALL
    SELECT 'company_name', companyid::TEXT FROM transcript_detail WHERE companyname IS NOT NULL
    GROUP BY companyid, companyname
    UNION ALL
    SELECT 'passage_position', transcriptid || '/' || componentorder FROM transcript_component
    UNION ALL
    SELECT 'passage_speaker', transcriptcomponentid::TEXT FROM component_person
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
