-- The fiscal quarter in each call's title against its calendar quarter.
-- uses: calls
SELECT keydevid, companyid, try_cast(period[4:7] AS INT) AS fiscal_year,
    try_cast(period[2] AS INT) AS fiscal_quarter,
    (year - fiscal_year) * 4 + quarter - fiscal_quarter AS lag_quarters
FROM (SELECT *, regexp_extract(title, 'Q[1-4] \d{4} Earnings Call') AS period FROM calls)
