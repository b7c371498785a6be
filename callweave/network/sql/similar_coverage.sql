-- The pairs of companies that share at least half of their analysts.
-- uses: coverage_overlaps
SELECT companyid AS company_a, other AS company_b, shared / either AS similarity
FROM coverage_overlaps
WHERE companyid < other AND 2 * shared >= either
