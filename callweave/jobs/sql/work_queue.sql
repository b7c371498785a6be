-- The companies after the checkpoint, in order.
-- uses: companies
SELECT row_number() OVER (ORDER BY companyid) AS queue_position, companyid, companyname, country, industry
FROM companies
WHERE companyid > 1452296
