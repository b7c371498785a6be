-- The links from a statement to its speaker and to the next statement, and whether both ends are nodes.
-- uses: statement_context, transcript_graph
SELECT *,
    src IN (SELECT src FROM transcript_graph WHERE kind = 'Statement') AND EXISTS (
        FROM transcript_graph node
        WHERE node.kind = if(link.kind = 'SPOKEN_BY', 'Participant', 'Statement') AND node.src = link.dst
    ) AS in_graph
FROM (
    SELECT 'SPOKEN_BY' AS kind, statement_id AS src, person_id AS dst
    FROM statement_context
    WHERE person_id IS NOT NULL AND speaker_name IS NOT NULL AND speaker_type IS NOT NULL
    UNION
    SELECT 'FOLLOWED_BY', statement_id,
        lead(statement_id) OVER (PARTITION BY keydevid ORDER BY statement_order) AS dst
    FROM statement_context
    WHERE statement_order IS NOT NULL
    QUALIFY dst IS NOT NULL
) link
