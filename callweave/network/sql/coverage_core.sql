-- The analysts with four companies and companies with six analysts that remain after all removals.
-- uses: coverage
WITH RECURSIVE peeled(step, analyst_id, companyid, links_before) AS (
    SELECT 0, analyst_id, companyid, 0::BIGINT FROM coverage
    UNION ALL
    SELECT step + 1, analyst_id, companyid, count(*) OVER ()
    FROM peeled
    QUALIFY count(*) OVER () <> links_before
        AND count(*) OVER (PARTITION BY analyst_id) >= 4 AND count(*) OVER (PARTITION BY companyid) >= 6
), core AS (
    SELECT * FROM peeled QUALIFY count(*) OVER (PARTITION BY step) = links_before
)
SELECT 'analyst' AS member_type, analyst_id AS member_id, count(*) AS core_degree FROM core GROUP BY analyst_id
UNION ALL
SELECT 'company', companyid, count(*) FROM core GROUP BY companyid
