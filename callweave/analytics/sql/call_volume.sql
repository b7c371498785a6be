-- Calls and calling companies with subtotals.
-- uses: calls, companies
SELECT (4 - bit_count(grouping(country, industry, year, quarter)))::INT AS depth, country, industry, year, quarter,
    count(*) AS calls, count(DISTINCT companyid) AS companies
FROM calls JOIN companies USING (companyid)
GROUP BY ROLLUP (country, industry, year, quarter)
HAVING count(*) > 0
