-- One row per known company and statement.
-- uses: newest_passages, companies
SELECT * EXCLUDE (copy), 1 AS rn
FROM newest_passages SEMI JOIN companies USING (companyid)
WHERE copy = 1
