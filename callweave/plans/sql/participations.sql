-- Each identified speaker's first statement in each call of a company.
-- uses: statements
SELECT companyid, c_transcriptpersonid, keydevid, transcriptpersonname, speakertypename
FROM statements
WHERE c_transcriptpersonid IS NOT NULL AND transcriptpersonname IS NOT NULL AND speakertypename IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY companyid, c_transcriptpersonid, keydevid ORDER BY transcriptid, c_transcriptcomponentid
) = 1
