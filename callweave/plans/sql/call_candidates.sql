-- The newest listing of each company and call, with the reason why it is unusable.
-- uses: companies
SELECT *,
    CASE
        WHEN NOT coalesce(companyid IN (SELECT companyid FROM companies), false) THEN 'unknown_company'
        WHEN keydevid IS NULL THEN 'null_call_id'
        WHEN headline IS NULL THEN 'null_title'
        WHEN NOT regexp_full_match(mostimportanttimeutc, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN 'bad_time'
    END AS reason
FROM transcript_detail
WHERE mostimportantdateutc >= DATE '2014-01-01'
QUALIFY row_number() OVER (
    PARTITION BY companyid, keydevid
    ORDER BY transcriptid DESC, headline, mostimportantdateutc, mostimportanttimeutc
) = 1
