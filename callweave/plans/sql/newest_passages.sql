-- The newest passage at each position of each company's calls; "copy" counts a component's repeats.
-- uses: spoken_passages
SELECT *, row_number() OVER (PARTITION BY companyid, c_transcriptcomponentid ORDER BY keydevid) AS copy
FROM (
    SELECT *
    FROM spoken_passages
    QUALIFY row_number() OVER (
        PARTITION BY companyid, keydevid, c_componentorder
        ORDER BY transcriptid DESC, c_transcriptcomponentid, transcriptpersonname, speakertypename
    ) = 1
)
