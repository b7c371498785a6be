-- A profile of every source column. A table without rows gives no rows here.
WITH documents(table_name, document) AS (
    SELECT 'transcript_detail', to_json(t) FROM transcript_detail t
    UNION ALL SELECT 'company_symbol', to_json(t) FROM company_symbol t
    UNION ALL SELECT 'company_profile', to_json(t) FROM company_profile t
    UNION ALL SELECT 'country_geo', to_json(t) FROM country_geo t
    UNION ALL SELECT 'company_industry', to_json(t) FROM company_industry t
    UNION ALL SELECT 'industry_sic', to_json(t) FROM industry_sic t
    UNION ALL SELECT 'transcript', to_json(t) FROM transcript t
    UNION ALL SELECT 'transcript_component', to_json(t) FROM transcript_component t
    UNION ALL SELECT 'component_person', to_json(t) FROM component_person t
), cells AS (
    SELECT table_name, column_name, document ->> column_name AS value,
        json_type(document, column_name) = 'VARCHAR'
            AND column_name NOT IN ('mostimportantdateutc', 'created_utc') AS is_text
    FROM (SELECT *, unnest(json_keys(document)) AS column_name FROM documents)
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, '[ \t\r\n]*')) AS blank_count,
    count(DISTINCT value) AS distinct_count, (max(length(value)) FILTER (is_text))::INT AS max_length
FROM cells
GROUP BY ALL
