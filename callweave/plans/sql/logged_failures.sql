-- The lines of the failure log that hold a company id.
SELECT * FROM (
    SELECT line_no, attempt,
        try_cast(regexp_extract(line, '^[[:space:]]*(\d+)[[:space:]]*$', 1) AS BIGINT) AS companyid
    FROM failed_company_log
)
WHERE companyid IS NOT NULL
