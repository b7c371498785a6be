-- The rows of each kind that the transcripts add to the graph.
-- uses: transcript_graph
SELECT kind, count(src) AS row_count
FROM unnest(['Participant', 'Statement', 'PARTICIPATED_IN', 'WAS_GIVEN_AT']) kinds(kind)
LEFT JOIN transcript_graph USING (kind)
GROUP BY ALL
