-- What is left of the masters without the companies that have closed.
-- uses: companies, calls
SELECT * FROM (
    SELECT 'company' AS table_name, companyid AS row_key, companyid FROM companies
    UNION ALL
    SELECT 'ecc', keydevid, companyid FROM calls
)
WHERE companyid NOT IN (SELECT companyid FROM company_profile WHERE companystatustypeid <> 1)
