-- The statements of company 12345, numbered.
-- uses: newest_passages
SELECT row_number() OVER (ORDER BY transcriptid, c_transcriptcomponentid) AS line_no,
    * EXCLUDE (companyid, c_transcriptid, copy)
FROM newest_passages
WHERE companyid = 12345 AND copy = 1
