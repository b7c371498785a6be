-- Each statement's place in its company's batches of 2,000.
-- uses: statements
SELECT companyid, (place // 2000)::INT AS batch_no, (place % 2000)::INT AS slot,
    (count(*) OVER (PARTITION BY companyid, place // 2000))::INT AS batch_size,
    c_transcriptcomponentid, keydevid, componenttext
FROM (
    SELECT *, row_number() OVER (PARTITION BY companyid ORDER BY transcriptid, c_transcriptcomponentid) - 1 AS place
    FROM statements
)
