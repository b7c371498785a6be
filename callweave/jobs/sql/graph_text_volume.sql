-- The rows and the text of each kind.
-- uses: graph_kinds, whole_graph
SELECT kind, count(src) AS row_count,
    sum(list_count(lengths))::BIGINT AS text_values,
    sum(len([n FOR n IN lengths IF n = 0]))::BIGINT AS empty_values,
    coalesce(sum(list_sum(lengths)), 0)::BIGINT AS text_chars
FROM (
    SELECT kind, src, [length(value) FOR value IN [name, symbol, title, description, text]] AS lengths
    FROM graph_kinds LEFT JOIN whole_graph USING (kind)
)
GROUP BY ALL
