-- The version of each call that was available a day after it.
-- uses: calls
WITH known AS (
    SELECT keydevid,
        max(transcriptid) FILTER (epoch_us(created_utc) <= epoch_us(datetime_utc + INTERVAL 24 HOURS))
            AS known_transcriptid,
        max(transcriptid) AS final_transcriptid,
        floor(min(epoch_us(created_utc) - epoch_us(datetime_utc)) / 1e6)::BIGINT AS first_lag_seconds
    FROM calls
    LEFT JOIN (FROM transcript_detail JOIN transcript USING (transcriptid) WHERE created_utc IS NOT NULL)
        USING (keydevid)
    WHERE datetime_utc IS NOT NULL
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM transcript_component WHERE transcriptid = known_transcriptid) AS known_passages
FROM known
