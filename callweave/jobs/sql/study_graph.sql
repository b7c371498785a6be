-- The graph around the calls of 2020 to 2022 in the country with most companies.
-- uses: whole_graph
WITH edge_types (kind, src_label, dst_label) AS (
    VALUES ('IN_COUNTRY', 'Company', 'Country'), ('IN_INDUSTRY', 'Company', 'Industry'),
        ('ARRANGED', 'Company', 'ECC'), ('PARTICIPATED_IN', 'Participant', 'ECC'), ('WAS_GIVEN_AT', 'Statement', 'ECC')
), edges AS (
    SELECT kind, src_label || ':' || src AS source, dst_label || ':' || dst AS target, src, dst
    FROM whole_graph JOIN edge_types USING (kind)
), residents AS (
    SELECT source FROM edges
    WHERE target = (SELECT target FROM edges WHERE kind = 'IN_COUNTRY' GROUP BY ALL ORDER BY count(*) DESC, target LIMIT 1)
), chosen_calls AS (
    SELECT target FROM edges SEMI JOIN residents USING (source)
    WHERE kind = 'ARRANGED' AND dst IN (SELECT src FROM whole_graph WHERE kind = 'ECC' AND year BETWEEN 2020 AND 2022)
), attached AS (
    SELECT source FROM edges SEMI JOIN chosen_calls USING (target)
), kept (node) AS (
    FROM chosen_calls UNION FROM attached
    UNION SELECT target FROM edges SEMI JOIN attached USING (source) WHERE kind IN ('IN_COUNTRY', 'IN_INDUSTRY')
), marked AS (
    SELECT *, source IN (FROM kept) AND target IN (FROM kept) AS is_kept FROM edges
), cuts AS (
    SELECT node, count(*) FILTER (NOT is_kept) AS cut_edges
    FROM (SELECT unnest([source, target]) AS node, is_kept FROM marked) SEMI JOIN kept USING (node)
    GROUP BY ALL
)
SELECT whole_graph.*, cut_edges FROM whole_graph JOIN cuts ON node = kind || ':' || src
UNION ALL BY NAME
SELECT kind, src, dst FROM marked WHERE is_kept
