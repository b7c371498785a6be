-- PageRank after twenty steps.
-- uses: call_network
WITH RECURSIVE nodes AS (
    SELECT label, node_id, count(*) AS degree, count(*) OVER () AS n FROM call_network GROUP BY label, node_id
), scores(step, label, node_id, score) AS (
    SELECT 0, label, node_id, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, to_label, to_id, 0.15 / max(n) + 0.85 * sum(score / degree)
    FROM scores JOIN nodes USING (label, node_id) JOIN call_network USING (label, node_id)
    WHERE step < 20
    GROUP BY step, to_label, to_id
)
SELECT label, node_id, score FROM scores WHERE step = 20
