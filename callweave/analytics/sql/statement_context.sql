-- Every current statement beside its speaker, call and company.
-- uses: statements, calls, companies
SELECT keydevid, c_transcriptcomponentid AS statement_id, c_componentorder AS statement_order,
    c_transcriptpersonid AS person_id, transcriptpersonname AS speaker_name, speakertypename AS speaker_type,
    componenttext AS text, companyid, symbol, country, industry, datetime_utc, year, quarter
FROM statements JOIN calls USING (companyid, keydevid) JOIN companies USING (companyid)
