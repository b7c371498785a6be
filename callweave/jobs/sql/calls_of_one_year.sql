-- The calls that the listings of 2020 give.
-- uses: companies
WITH candidates AS (
    SELECT *, mostimportantdateutc + try_cast(mostimportanttimeutc AS TIME) AS held
    FROM transcript_detail SEMI JOIN companies USING (companyid)
    WHERE year(mostimportantdateutc) = 2020
    QUALIFY row_number() OVER (
        PARTITION BY companyid, keydevid
        ORDER BY transcriptid DESC, headline, mostimportantdateutc, mostimportanttimeutc
    ) = 1
)
SELECT keydevid, companyid, headline AS title, quarter(held)::INT AS quarter, year(held)::INT AS year,
    held AS datetime_utc
FROM candidates
WHERE keydevid IS NOT NULL AND headline IS NOT NULL
    AND coalesce(regexp_full_match(mostimportanttimeutc, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'), true)
QUALIFY companyid = min(companyid) OVER (PARTITION BY keydevid)
