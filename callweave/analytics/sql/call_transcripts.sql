-- Each call as one text.
-- uses: statement_context
SELECT keydevid, companyid, count(*) AS statements,
    string_agg(coalesce(speaker_name, 'Unknown') || ': ' || coalesce(text, ''), chr(10) ORDER BY statement_order)
        AS full_text
FROM statement_context
GROUP BY ALL
