-- Each call's bursts of versions.
WITH listed AS (
    SELECT DISTINCT keydevid, transcriptid, make_timestamp(epoch_us(created_utc)) AS created
    FROM transcript JOIN transcript_detail USING (transcriptid)
    WHERE created_utc IS NOT NULL AND keydevid IS NOT NULL
), marked AS (
    SELECT *, created > lag(created) OVER (PARTITION BY keydevid ORDER BY created) + INTERVAL 48 HOURS AS reopened
    FROM listed
), numbered AS (
    SELECT *, count(*) FILTER (reopened) OVER (PARTITION BY keydevid ORDER BY created) AS burst FROM marked
)
SELECT keydevid, min(created) AS first_utc, max(created) AS last_utc, count(*) AS versions,
    max(transcriptid) AS newest_transcriptid
FROM numbered
GROUP BY keydevid, burst
