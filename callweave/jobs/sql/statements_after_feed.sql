-- The Statement nodes after the delivered lines are merged.
-- uses: transcript_graph, typed_statement_feed, calls
WITH stored AS (
    SELECT src AS id, {'text': text, 'name': name, 'position': statement_order} AS old
    FROM transcript_graph
    WHERE kind = 'Statement'
), delivered AS (
    SELECT c_transcriptcomponentid AS id,
        arg_max({'text': componenttext, 'name': transcriptpersonname, 'position': c_componentorder}, line_no) AS new
    FROM typed_statement_feed
    WHERE valid
    GROUP BY ALL
), edges AS (
    SELECT src, dst FROM transcript_graph WHERE kind = 'WAS_GIVEN_AT'
    UNION
    SELECT c_transcriptcomponentid, keydevid FROM typed_statement_feed SEMI JOIN calls USING (keydevid)
)
SELECT id AS c_transcriptcomponentid, coalesce(new, old)['text'] AS text, coalesce(new, old)['name'] AS name,
    coalesce(new, old)['position'] AS statement_order,
    CASE
        WHEN old IS NULL THEN 'created'
        WHEN new IS NULL THEN 'untouched'
        WHEN new IS DISTINCT FROM old THEN 'updated'
        ELSE 'unchanged'
    END AS outcome,
    coalesce(linked, 0) AS calls
FROM stored
FULL JOIN delivered USING (id)
LEFT JOIN (SELECT src AS id, count(*) AS linked FROM edges GROUP BY ALL) USING (id)
