-- The stored rows after a first leg, after the second leg's nodes, and in the end.
-- uses: wanted_edges
WITH items AS (
    SELECT kind, companyid, (src, dst) AS item, false AS is_node FROM wanted_edges WHERE has_call
    UNION ALL
    SELECT if(kind = 'WAS_GIVEN_AT', 'Statement', 'Participant'), companyid, (src, src), true FROM wanted_edges
), kinds AS (
    SELECT unnest(['Participant', 'Statement', 'PARTICIPATED_IN', 'WAS_GIVEN_AT']) AS kind
)
SELECT kind,
    count(DISTINCT item) FILTER (companyid <= 1452296) AS after_first_leg,
    count(DISTINCT item) FILTER (companyid <= 1452296 OR is_node) AS at_stop,
    count(DISTINCT item) AS after_restart
FROM kinds LEFT JOIN items USING (kind)
GROUP BY ALL
