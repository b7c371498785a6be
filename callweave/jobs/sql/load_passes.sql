-- The pass of each company in a two-pass load, and the nodes it creates and finds.
-- uses: statements, loaded_companies
WITH holdings AS (
    SELECT companyid, c_transcriptcomponentid AS component,
        companyid > min(companyid) OVER (PARTITION BY c_transcriptcomponentid) AS clashes
    FROM statements SEMI JOIN loaded_companies USING (companyid)
), passes AS (
    SELECT *, 1 + (bool_or(clashes) OVER (PARTITION BY companyid))::INT AS load_pass FROM holdings
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY component ORDER BY load_pass, companyid) AS turn FROM passes
)
SELECT companyid, load_pass, count(*) FILTER (turn = 1) AS nodes_created,
    count(*) FILTER (turn > 1) AS nodes_matched
FROM turns
GROUP BY ALL
