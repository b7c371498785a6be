-- The length of each call and who took part.
-- uses: calls, statement_context
SELECT keydevid, companyid, count(statement_id) AS statements,
    count(DISTINCT person_id) FILTER (speaker_type = 'Executives') AS executives,
    count(DISTINCT person_id) FILTER (speaker_type = 'Analysts') AS analysts,
    coalesce(sum(n), 0)::BIGINT AS words,
    coalesce(sum(n) FILTER (speaker_type = 'Executives'), 0) / nullif(sum(n), 0) AS executive_share
FROM calls
LEFT JOIN (SELECT *, len(regexp_extract_all(text, '[^ \t\r\n]+')) AS n FROM statement_context)
    USING (keydevid, companyid)
GROUP BY ALL
