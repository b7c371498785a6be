-- The last valid line about each statement.
-- uses: typed_statement_feed
SELECT c_transcriptcomponentid, componenttext AS text, transcriptpersonname AS name,
    c_componentorder AS statement_order, line_no
FROM typed_statement_feed
WHERE valid
QUALIFY line_no = max(line_no) OVER (PARTITION BY c_transcriptcomponentid)
