-- What is left of the graph without the companies that have closed and all that hung on them alone.
-- uses: whole_graph, operating_masters
WITH labels(kind, src_label, dst_label) AS (
    VALUES ('IN_COUNTRY', 'Company', 'Country'), ('IN_INDUSTRY', 'Company', 'Industry'),
        ('ARRANGED', 'Company', 'ECC'), ('PARTICIPATED_IN', 'Participant', 'ECC'),
        ('WAS_GIVEN_AT', 'Statement', 'ECC')
), ends AS (
    SELECT kind, src, dst, unnest([src_label, dst_label]) AS label, unnest([src, dst]) AS node
    FROM whole_graph JOIN labels USING (kind)
), deleted AS (
    SELECT kind AS label, src AS node FROM whole_graph WHERE kind IN ('Company', 'ECC')
    EXCEPT
    SELECT if(table_name = 'company', 'Company', 'ECC'), row_key::TEXT FROM operating_masters
), removed AS (
    SELECT DISTINCT kind, src, dst, true AS gone FROM ends SEMI JOIN deleted USING (label, node)
), degrees AS (
    SELECT label AS kind, node AS src, count(*) AS edges, count(gone) AS lost
    FROM ends LEFT JOIN removed USING (kind, src, dst) GROUP BY label, node
)
SELECT g.kind, g.src, g.dst, name, symbol, title, time, quarter, year, description, text, statement_order,
    CASE WHEN g.kind NOT IN (SELECT kind FROM labels) THEN coalesce(lost, 0) END AS lost_edges
FROM whole_graph g
ANTI JOIN removed USING (kind, src, dst)
ANTI JOIN deleted ON label = g.kind AND node = g.src
LEFT JOIN degrees USING (kind, src)
WHERE edges IS NULL OR lost < edges
