-- The distance of every reachable node from the company with most calls.
-- uses: call_network, calls
WITH RECURSIVE reached(label, node_id, hops) USING KEY (label, node_id) AS (
    (SELECT 'Company', companyid, 0 FROM calls GROUP BY companyid ORDER BY count(*) DESC, companyid LIMIT 1)
    UNION ALL
    SELECT DISTINCT to_label, to_id, hops + 1
    FROM reached JOIN call_network USING (label, node_id)
    WHERE NOT EXISTS (FROM recurring.reached seen WHERE seen.label = to_label AND seen.node_id = to_id)
)
SELECT * FROM reached
