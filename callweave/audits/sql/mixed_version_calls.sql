-- The calls whose statements come from several versions.
-- uses: statements
WITH marked AS (
    SELECT *, max(transcriptid) OVER (PARTITION BY companyid, keydevid) AS newest
    FROM statements
    WHERE keydevid IS NOT NULL
), measured AS (
    SELECT *, max(c_componentorder) FILTER (transcriptid = newest) OVER (PARTITION BY companyid, keydevid) AS ending
    FROM marked
)
SELECT companyid, keydevid, count(DISTINCT transcriptid) AS versions, newest AS newest_transcriptid,
    count(*) AS statements, count(*) FILTER (transcriptid < newest) AS older_statements,
    count(*) FILTER (c_componentorder > ending) AS tail_statements
FROM measured
GROUP BY ALL
HAVING versions > 1
