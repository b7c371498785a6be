-- The time between each company's calls.
-- uses: calls
SELECT keydevid, companyid, previous_keydevid, (datetime_utc::DATE - before::DATE)::INT AS days_since,
    if(quarters = 0, 0, quarters - 1)::INT AS quarters_skipped
FROM (
    SELECT *, lag(keydevid) OVER by_time AS previous_keydevid, lag(datetime_utc) OVER by_time AS before,
        year * 4 + quarter - lag(year * 4 + quarter) OVER by_time AS quarters
    FROM calls
    WHERE datetime_utc IS NOT NULL
    WINDOW by_time AS (PARTITION BY companyid ORDER BY datetime_utc, keydevid)
)
