-- The pairs of people who share two or more calls.
-- uses: attendance, calls
SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS shared_calls,
    count(DISTINCT companyid) AS shared_companies
FROM attendance a JOIN attendance b USING (keydevid) JOIN calls USING (keydevid)
WHERE a.person_id < b.person_id
GROUP BY ALL
HAVING count(*) > 1
