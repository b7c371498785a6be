-- The rows in each dataset of a full load.
-- uses: companies, calls, statements, participations, participants, graph_kinds, whole_graph
SELECT layer, kind AS dataset, count(src) AS row_count
FROM graph_kinds LEFT JOIN whole_graph USING (kind)
GROUP BY ALL
UNION ALL SELECT 'staged', 'company', count(*) FROM companies
UNION ALL SELECT 'staged', 'ecc', count(*) FROM calls
UNION ALL SELECT 'staged', 'statements', count(*) FROM statements
UNION ALL SELECT 'staged', 'participations', count(*) FROM participations
UNION ALL SELECT 'staged', 'participants', count(*) FROM participants
