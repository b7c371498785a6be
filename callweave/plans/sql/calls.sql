-- One row per call, under the lowest company with a usable listing.
-- uses: call_candidates
SELECT keydevid, companyid, headline AS title, quarter(held)::INT AS quarter, year(held)::INT AS year,
    held AS datetime_utc
FROM (
    SELECT *, mostimportantdateutc + try_cast(mostimportanttimeutc AS TIME) AS held
    FROM call_candidates
    WHERE reason IS NULL
    QUALIFY companyid = min(companyid) OVER (PARTITION BY keydevid)
)
