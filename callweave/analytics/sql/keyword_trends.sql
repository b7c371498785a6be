-- How often calls mention three themes.
-- uses: statement_context
SELECT industry, year, quarter, keyword, count(DISTINCT keydevid) AS calls,
    count(DISTINCT keydevid) FILTER (contains(folded, keyword)) AS calls_mentioning,
    count(*) FILTER (contains(folded, keyword)) AS statements_mentioning,
    count(DISTINCT keydevid) FILTER (contains(folded, keyword)) / count(DISTINCT keydevid) AS call_share
FROM (
    SELECT *, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
        unnest(['inflation', 'tariff', 'supply chain']) AS keyword
    FROM statement_context
    WHERE year IS NOT NULL
)
GROUP BY ALL
