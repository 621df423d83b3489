WITH {{clean_data}},
tallies AS (
    SELECT 'bronze_clientes' AS tabela, updated, 1 AS loaded, 0 AS passed FROM bronze_clientes
    UNION ALL SELECT 'bronze_clientes', updated, 0, 1 FROM valid_clientes
    UNION ALL SELECT 'bronze_vendas', updated, 1, 0 FROM bronze_vendas
    UNION ALL SELECT 'bronze_vendas', updated, 0, 1 FROM valid_vendas
    UNION ALL SELECT 'bronze_suporte', updated, 1, 0 FROM bronze_suporte
    UNION ALL SELECT 'bronze_suporte', updated, 0, 1 FROM valid_suporte
)
SELECT tabela, updated::date - days_back::int AS window_start, sum(loaded)::bigint AS total,
    sum(loaded - passed)::bigint AS invalid, invalid / total AS invalid_share,
    max(updated) AS last_load
FROM (SELECT *, unnest(range(7)) AS days_back FROM tallies)
GROUP BY 1, 2
