-- Every ordered pair of companies that share an analyst, each company with itself included.
-- uses: coverage
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY companyid) AS analysts FROM coverage)
SELECT a.companyid, b.companyid AS other, count(*) AS shared,
    max(a.analysts) + max(b.analysts) - count(*) AS either
FROM sized a JOIN sized b USING (analyst_id)
GROUP BY ALL
