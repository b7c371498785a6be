-- Each call with its owner's ticker.
-- uses: companies, calls
SELECT calls.*, symbol FROM calls JOIN companies USING (companyid)
