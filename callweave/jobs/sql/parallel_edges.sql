-- The edges that appending stores more than once.
-- uses: wanted_edges
SELECT kind, src, dst, count(*) AS copies FROM wanted_edges WHERE has_call GROUP BY ALL HAVING count(*) > 1
