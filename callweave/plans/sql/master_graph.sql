-- The nodes and edges made from the masters.
-- uses: companies, calls
SELECT 'Company' AS kind, companyid::TEXT AS src, companyid::TEXT AS dst, companyname AS name, symbol
FROM companies
UNION ALL BY NAME
SELECT DISTINCT 'Country' AS kind, country AS src, country AS dst, country AS name FROM companies
UNION ALL BY NAME
SELECT DISTINCT 'Industry' AS kind, industry AS src, industry AS dst, industry AS name FROM companies
UNION ALL BY NAME
SELECT 'ECC' AS kind, keydevid::TEXT AS src, keydevid::TEXT AS dst, symbol, title, datetime_utc AS time,
    quarter, year
FROM calls JOIN companies USING (companyid)
UNION ALL BY NAME
SELECT 'IN_COUNTRY' AS kind, companyid::TEXT AS src, country AS dst FROM companies
UNION ALL BY NAME
SELECT 'IN_INDUSTRY' AS kind, companyid::TEXT AS src, industry AS dst FROM companies
UNION ALL BY NAME
SELECT 'ARRANGED' AS kind, companyid::TEXT AS src, keydevid::TEXT AS dst FROM calls
