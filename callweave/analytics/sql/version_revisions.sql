-- What each version changes in the one before.
WITH steps AS (
    SELECT *, lag(transcriptid) OVER (PARTITION BY keydevid ORDER BY transcriptid) AS previous_transcriptid
    FROM (SELECT DISTINCT keydevid, transcriptid FROM transcript_detail WHERE keydevid IS NOT NULL)
    QUALIFY previous_transcriptid IS NOT NULL
), wordings AS (
    SELECT transcriptid AS version, componentorder, [first(componenttext ORDER BY transcriptcomponentid)] AS wording
    FROM transcript_component
    WHERE componentorder IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT keydevid, transcriptid, now.wording AS new, before.wording AS old
    FROM (FROM steps JOIN wordings ON version = transcriptid) now
    FULL JOIN (FROM steps JOIN wordings ON version = previous_transcriptid) before
        USING (keydevid, transcriptid, componentorder)
)
SELECT keydevid, transcriptid, previous_transcriptid,
    count(new) FILTER (old IS NULL) AS added, count(old) FILTER (new IS NULL) AS removed,
    count(new) FILTER (old IS NOT NULL AND old IS DISTINCT FROM new) AS reworded,
    count(new) FILTER (old IS NOT DISTINCT FROM new) AS unchanged
FROM steps LEFT JOIN compared USING (keydevid, transcriptid)
GROUP BY ALL
