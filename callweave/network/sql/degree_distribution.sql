-- How many nodes have how many edges.
-- uses: whole_graph
WITH sides(kind, side, label) AS (
    VALUES ('IN_COUNTRY', 'src', 'Company'), ('IN_COUNTRY', 'dst', 'Country'),
        ('IN_INDUSTRY', 'src', 'Company'), ('IN_INDUSTRY', 'dst', 'Industry'),
        ('ARRANGED', 'src', 'Company'), ('ARRANGED', 'dst', 'ECC'),
        ('PARTICIPATED_IN', 'src', 'Participant'), ('PARTICIPATED_IN', 'dst', 'ECC'),
        ('WAS_GIVEN_AT', 'src', 'Statement'), ('WAS_GIVEN_AT', 'dst', 'ECC')
), ends AS (
    SELECT kind, 'src' AS side, src AS node, count(*) AS edges FROM whole_graph GROUP BY ALL
    UNION ALL
    SELECT kind, 'dst', dst, count(*) FROM whole_graph GROUP BY ALL
)
SELECT kind, side, coalesce(edges, 0) AS degree, count(*) AS nodes
FROM (SELECT sides.kind, side, src AS node FROM sides JOIN whole_graph g ON g.kind = sides.label)
LEFT JOIN ends USING (kind, side, node)
GROUP BY ALL
