-- Each analyst's question with the answer that follows.
-- uses: statement_context
WITH marked AS (
    SELECT *, speaker_type IS NOT DISTINCT FROM 'Executives' AS answers
    FROM statement_context
    WHERE statement_order IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (NOT answers) OVER (PARTITION BY keydevid ORDER BY statement_order) AS run FROM marked
)
SELECT keydevid, max(statement_id) FILTER (NOT answers) AS question_id,
    max(person_id) FILTER (NOT answers) AS analyst_id, count(*) FILTER (answers) AS answer_statements,
    first(person_id ORDER BY statement_order) FILTER (answers) AS responder_id,
    string_agg(text, chr(10) ORDER BY statement_order) FILTER (answers) AS answer_text
FROM runs
GROUP BY keydevid, run
HAVING bool_or(speaker_type = 'Analysts')
