-- The similarity of management's wording between consecutive calls.
-- uses: statement_context
WITH counts AS (
    SELECT companyid, keydevid, datetime_utc, lower(run) AS term, count(*) AS uses
    FROM (
        SELECT companyid, keydevid, datetime_utc, unnest(regexp_extract_all(text, '[\pL\p{Nd}]+')) AS run
        FROM statement_context
        WHERE speaker_type = 'Executives' AND datetime_utc IS NOT NULL
    )
    GROUP BY ALL
), steps AS (
    SELECT keydevid, lag(keydevid) OVER by_time AS previous_keydevid, norm * lag(norm) OVER by_time AS norms
    FROM (SELECT companyid, keydevid, datetime_utc, sqrt(sum(uses * uses)) AS norm FROM counts GROUP BY ALL)
    WINDOW by_time AS (PARTITION BY companyid ORDER BY datetime_utc, keydevid)
)
SELECT now.keydevid, now.companyid, previous_keydevid,
    coalesce(sum(now.uses * before.uses), 0) / max(norms) AS similarity,
    count(*) - count(before.term) AS new_terms
FROM counts now
JOIN steps ON steps.keydevid = now.keydevid AND previous_keydevid IS NOT NULL
LEFT JOIN counts before ON before.keydevid = previous_keydevid AND before.term = now.term
GROUP BY ALL
