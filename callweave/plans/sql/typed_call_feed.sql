-- The delivered extract of calls, typed.
WITH typed AS (
    SELECT row_no,
        CASE WHEN isfinite(companyid) AND companyid = floor(companyid) THEN try_cast(companyid AS BIGINT) END
            AS companyid,
        CASE WHEN regexp_full_match(keydevid, ' *-?\d+(\.0+)? *')
            THEN try_cast(split_part(trim(keydevid), '.', 1) AS BIGINT) END AS keydevid,
        title,
        CASE WHEN regexp_full_match(datetime_utc, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
            THEN try_cast(left(datetime_utc, 19) AS TIMESTAMP) END AS held,
        datetime_utc AS delivered_time
    FROM call_feed
)
SELECT row_no, companyid, keydevid, title, held AS datetime_utc, year(held)::INT AS year,
    quarter(held)::INT AS quarter,
    CASE
        WHEN companyid IS NULL THEN 'bad_company'
        WHEN keydevid IS NULL THEN 'bad_call_id'
        WHEN title IS NULL THEN 'null_title'
        WHEN held IS NULL AND delivered_time IS NOT NULL THEN 'bad_time'
    END AS problem
FROM typed
