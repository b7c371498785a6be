-- Each company's label after ten steps of label propagation.
-- uses: coverage_overlaps
WITH RECURSIVE voters AS (
    SELECT companyid, other FROM coverage_overlaps WHERE 5 * shared >= either
), labels(step, companyid, community) AS (
    SELECT DISTINCT 0, companyid, companyid FROM voters
    UNION ALL
    SELECT step + 1, other, first(community ORDER BY votes DESC, community)
    FROM (
        SELECT step, other, community, count(*) AS votes
        FROM labels JOIN voters USING (companyid)
        WHERE step < 10
        GROUP BY ALL
    )
    GROUP BY step, other
)
SELECT companyid, community, count(*) OVER (PARTITION BY community) AS community_size FROM labels WHERE step = 10
