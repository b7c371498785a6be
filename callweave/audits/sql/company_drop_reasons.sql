-- Why a company with transcripts is not in the master.
-- uses: companies
WITH dropped AS (
    SELECT companyid, max(mostimportantdateutc) AS last_call,
        count(DISTINCT keydevid) FILTER (mostimportantdateutc >= DATE '2014-01-01') AS calls_lost
    FROM transcript_detail ANTI JOIN companies USING (companyid)
    WHERE companyid IS NOT NULL
    GROUP BY ALL
)
SELECT d.companyid,
    CASE
        WHEN last_call IS NULL OR last_call <= DATE '2014-01-01' THEN 'no_recent_call'
        WHEN NOT EXISTS (
            FROM company_symbol WHERE relatedcompanyid = d.companyid AND activeflag = 1 AND symbolvalue IS NOT NULL
        ) THEN 'no_symbol'
        WHEN p.companyid IS NULL THEN 'no_profile'
        WHEN country IS NULL THEN 'no_country'
        WHEN NOT EXISTS (
            FROM company_industry i JOIN industry_sic USING (subtypeid)
            WHERE i.companyid = d.companyid AND siccode IS NOT NULL AND sicdescription IS NOT NULL
        ) THEN 'no_industry'
        WHEN city IS NULL THEN 'null_city'
        WHEN companystatustypeid IS NULL THEN 'null_status'
        ELSE 'null_name'
    END AS reason,
    calls_lost
FROM dropped d LEFT JOIN company_profile p ON p.companyid = d.companyid LEFT JOIN country_geo USING (countryid)
