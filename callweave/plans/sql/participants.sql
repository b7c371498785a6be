-- Each identified speaker's first statement at a company.
-- uses: statements
SELECT companyid, c_transcriptpersonid, transcriptpersonname, speakertypename, keydevid
FROM statements
WHERE c_transcriptpersonid IS NOT NULL AND transcriptpersonname IS NOT NULL AND speakertypename IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY companyid, c_transcriptpersonid ORDER BY transcriptid, c_transcriptcomponentid
) = 1
