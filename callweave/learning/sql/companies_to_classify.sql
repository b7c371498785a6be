-- The companies that get a predicted sector: the held-out ones and those without a sector.
WITH speaking AS (
    SELECT DISTINCT companyid
    FROM transcript_detail JOIN transcript_component USING (transcriptid)
    WHERE componenttext IS NOT NULL AND companyid IS NOT NULL
), sectors AS (
    SELECT companyid, left(min(siccode), 1) AS actual_sector
    FROM company_industry JOIN industry_sic USING (subtypeid)
    WHERE sicdescription IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM speaking LEFT JOIN sectors USING (companyid) WHERE companyid % 5 = 0 OR actual_sector IS NULL
