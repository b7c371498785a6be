-- The periods in which a company went by one name.
WITH daily AS (
    SELECT companyid, mostimportantdateutc AS valid_from,
        first(companyname ORDER BY transcriptid DESC, companyname) AS companyname
    FROM transcript_detail
    WHERE companyid IS NOT NULL AND companyname IS NOT NULL AND mostimportantdateutc IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM daily
    QUALIFY companyname IS DISTINCT FROM lag(companyname) OVER (PARTITION BY companyid ORDER BY valid_from)
)
SELECT companyid, valid_from, lead(valid_from) OVER (PARTITION BY companyid ORDER BY valid_from) AS valid_to,
    companyname
FROM changes
