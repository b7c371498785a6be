-- The failure log per company id.
-- uses: logged_failures, companies
SELECT companyid, count(*) AS failures, min(attempt) AS first_attempt, max(attempt) AS last_attempt,
    max(line_no) AS last_line_no, companyname
FROM logged_failures LEFT JOIN companies USING (companyid)
GROUP BY ALL
