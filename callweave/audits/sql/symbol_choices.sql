-- Each company's shortest and four-character symbol.
WITH choices AS (
    SELECT companyid, count(DISTINCT symbolvalue) AS active_symbols,
        first(symbolvalue ORDER BY length(symbolvalue), symbolvalue) AS symbol,
        min(symbolvalue) FILTER (length(symbolvalue) = 4) AS four_char_symbol
    FROM company_profile LEFT JOIN company_symbol ON relatedcompanyid = companyid AND activeflag = 1
    GROUP BY ALL
)
SELECT *, if(symbol IS NULL, 0, count(*) OVER (PARTITION BY symbol) - 1) AS sharers FROM choices
