-- Who took part in which call, without the operators.
-- uses: transcript_graph
SELECT src AS person_id, dst AS keydevid
FROM transcript_graph
WHERE kind = 'PARTICIPATED_IN'
    AND src NOT IN (SELECT src FROM transcript_graph WHERE kind = 'Participant' AND description = 'Operator')
