-- The rows that each join between the sources loses. A child table without rows gives no row here.
WITH checked(child_table, parent_table, value, found) AS (
    SELECT 'transcript_detail', 'transcript', transcriptid,
        transcriptid IN (SELECT transcriptid FROM transcript) FROM transcript_detail
    UNION ALL SELECT 'transcript_detail', 'company_profile', companyid,
        companyid IN (SELECT companyid FROM company_profile) FROM transcript_detail
    UNION ALL SELECT 'transcript_component', 'transcript_detail', transcriptid,
        transcriptid IN (SELECT transcriptid FROM transcript_detail) FROM transcript_component
    UNION ALL SELECT 'transcript_component', 'component_person', transcriptcomponentid,
        transcriptcomponentid IN (SELECT transcriptcomponentid FROM component_person) FROM transcript_component
    UNION ALL SELECT 'component_person', 'transcript_component', transcriptcomponentid,
        transcriptcomponentid IN (SELECT transcriptcomponentid FROM transcript_component) FROM component_person
    UNION ALL SELECT 'company_symbol', 'company_profile', relatedcompanyid,
        relatedcompanyid IN (SELECT companyid FROM company_profile) FROM company_symbol
    UNION ALL SELECT 'company_profile', 'country_geo', countryid,
        countryid IN (SELECT countryid FROM country_geo) FROM company_profile
    UNION ALL SELECT 'company_industry', 'company_profile', companyid,
        companyid IN (SELECT companyid FROM company_profile) FROM company_industry
    UNION ALL SELECT 'company_industry', 'industry_sic', subtypeid,
        subtypeid IN (SELECT subtypeid FROM industry_sic) FROM company_industry
)
SELECT child_table, parent_table, count(*) AS child_rows, count(*) - count(value) AS null_rows,
    count(value) FILTER (NOT found) AS dangling_rows, count(DISTINCT value) FILTER (NOT found) AS dangling_values
FROM checked
GROUP BY ALL
