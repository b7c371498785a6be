-- The wanted edges whose call has no node.
-- uses: wanted_edges
SELECT DISTINCT kind, src, dst, NOT bool_or(has_call) OVER (PARTITION BY kind, src) AS src_isolated
FROM wanted_edges
QUALIFY NOT has_call
