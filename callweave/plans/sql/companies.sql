-- One complete row per company.
WITH names AS (
    SELECT companyid, companyname
    FROM transcript_detail
    WHERE mostimportantdateutc > DATE '2014-01-01'
    QUALIFY row_number() OVER (PARTITION BY companyid ORDER BY transcriptid DESC, companyname) = 1
), symbols AS (
    SELECT relatedcompanyid AS companyid, first(symbolvalue ORDER BY length(symbolvalue), symbolvalue) AS symbol
    FROM company_symbol
    WHERE activeflag = 1 AND symbolvalue IS NOT NULL
    GROUP BY ALL
), industries AS (
    SELECT companyid, first(sicdescription ORDER BY siccode, sicdescription) AS industry
    FROM company_industry JOIN industry_sic USING (subtypeid)
    WHERE siccode IS NOT NULL AND sicdescription IS NOT NULL
    GROUP BY ALL
)
SELECT companyid, companyname, symbol, country, industry
FROM names
JOIN symbols USING (companyid)
JOIN industries USING (companyid)
JOIN company_profile USING (companyid)
JOIN country_geo USING (countryid)
WHERE companyname IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL AND companystatustypeid IS NOT NULL
