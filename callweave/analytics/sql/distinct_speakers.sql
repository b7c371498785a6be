-- The exact number of speakers per country and year, and over all years.
SELECT country, period, count(DISTINCT transcriptpersonid) AS speakers
FROM (
    SELECT country, transcriptpersonid, unnest([year(mostimportantdateutc)::TEXT, 'all']) AS period
    FROM transcript_component
    JOIN transcript_detail USING (transcriptid)
    JOIN company_profile USING (companyid)
    JOIN country_geo USING (countryid)
    WHERE transcriptpersonid IS NOT NULL AND mostimportantdateutc IS NOT NULL AND country IS NOT NULL
)
GROUP BY ALL
