-- The hundred statements with the highest BM25 score for three terms.
-- uses: statement_context
WITH tokenized AS (
    SELECT keydevid, statement_id, companyid,
        [lower(run) FOR run IN regexp_extract_all(text, '[\pL\p{Nd}]+')] AS terms
    FROM statement_context
    WHERE text IS NOT NULL
), corpus AS (
    SELECT *, count(*) OVER () AS n, avg(len(terms)) OVER () AS mean FROM tokenized
), matches AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS df
    FROM (
        SELECT *, len([t FOR t IN terms IF t = term])::DOUBLE AS tf
        FROM corpus, unnest(['inflation', 'margin', 'guidance']) wanted(term)
    )
    WHERE tf > 0
), scored AS (
    SELECT keydevid, statement_id, companyid,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(terms) / mean))) AS score
    FROM matches
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, statement_id, keydevid))::INT AS hit_rank, *
FROM scored
QUALIFY hit_rank <= 100
