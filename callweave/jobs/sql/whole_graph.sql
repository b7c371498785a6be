-- All nodes and edges, with their keys as text.
-- uses: master_graph, transcript_graph
SELECT * FROM master_graph
UNION ALL BY NAME
SELECT * REPLACE (src::TEXT AS src, dst::TEXT AS dst) FROM transcript_graph
