-- The analysts kept, gained and lost from call to call.
-- uses: statement_context
WITH audiences AS (
    SELECT companyid, keydevid, datetime_utc,
        list_distinct(list(if(speaker_type = 'Analysts', person_id, NULL))) AS now
    FROM statement_context
    WHERE datetime_utc IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, lag(keydevid) OVER by_time AS previous_keydevid, lag(now) OVER by_time AS before
    FROM audiences
    WINDOW by_time AS (PARTITION BY companyid ORDER BY datetime_utc, keydevid)
)
SELECT keydevid, companyid, previous_keydevid, len(list_intersect(now, before)) AS kept,
    len(now) - kept AS gained, len(before) - kept AS lost
FROM steps
WHERE previous_keydevid IS NOT NULL
