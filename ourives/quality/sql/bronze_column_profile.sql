WITH {{bronze_cells}},
declared AS (
    SELECT table_name AS tabela, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('bronze_clientes', 'bronze_vendas', 'bronze_suporte')
      AND column_name NOT IN ('arquivo_origem', 'updated')
)
SELECT tabela, column_name,
    count(cells.tabela) AS total,
    count(cells.tabela) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    IF(is_text, count(*) FILTER (value LIKE ' %' OR value LIKE '% '), NULL) AS padded_count,
    IF(is_text, count(*) FILTER (regexp_full_match(value, ' *')), NULL) AS blank_count,
    IF(is_text, max(length(value)), NULL)::int AS max_length
FROM declared LEFT JOIN cells USING (tabela, column_name)
GROUP BY tabela, column_name, is_text
