-- How each company's joined rows shrink to its statements.
-- uses: spoken_passages, newest_passages, companies
SELECT companyid, joined_rows, count(*) AS newest_rows, count(*) FILTER (copy > 1) AS duplicates,
    count(*) FILTER (copy = 1) AS kept
FROM newest_passages
JOIN (SELECT companyid, count(*) AS joined_rows FROM spoken_passages GROUP BY ALL) USING (companyid)
SEMI JOIN companies USING (companyid)
GROUP BY ALL
