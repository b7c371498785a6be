-- The stored statements of each company's latest call.
-- uses: calls, transcript_graph
WITH latest AS (
    FROM calls
    WHERE datetime_utc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY companyid ORDER BY datetime_utc DESC, keydevid DESC) = 1
)
SELECT keydevid, companyid, datetime_utc, node.src AS c_transcriptcomponentid, node.text, node.name,
    node.statement_order
FROM latest
JOIN transcript_graph edge ON edge.kind = 'WAS_GIVEN_AT' AND edge.dst = keydevid
JOIN transcript_graph node ON node.kind = 'Statement' AND node.src = edge.src
