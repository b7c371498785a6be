-- The first usable row of each delivered call.
-- uses: typed_call_feed, companies
SELECT keydevid, companyid, title, quarter, year, datetime_utc, row_no
FROM typed_call_feed SEMI JOIN companies USING (companyid)
WHERE problem IS NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY keydevid)
