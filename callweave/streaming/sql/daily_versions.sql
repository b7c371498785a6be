-- The versions published on each day.
SELECT created_day, count(*) AS versions, count(*) FILTER (created_day - call_date > 30) AS late_versions,
    count(*) - count(call_date) AS undated_versions
FROM (
    SELECT transcriptid, make_timestamp(epoch_us(created_utc))::DATE AS created_day,
        min(mostimportantdateutc) AS call_date
    FROM transcript LEFT JOIN transcript_detail USING (transcriptid)
    WHERE created_utc IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
