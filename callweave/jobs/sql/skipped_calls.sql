-- The call candidates that are not stored.
-- uses: call_candidates, calls
SELECT companyid, keydevid, transcriptid, headline, coalesce(reason, 'other_owner') AS reason
FROM call_candidates ANTI JOIN calls USING (companyid, keydevid)
