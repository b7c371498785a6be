-- The edges between calls and their companies and speakers, in both directions.
-- uses: attendance, calls
WITH edges AS (
    SELECT 'Company' AS label, companyid AS node_id, keydevid FROM calls
    UNION ALL
    SELECT 'Participant', person_id, keydevid FROM attendance
)
SELECT label, node_id, 'ECC' AS to_label, keydevid AS to_id FROM edges
UNION ALL
SELECT 'ECC', keydevid, label, node_id FROM edges
