cells AS (
    SELECT 'bronze_clientes' AS tabela, *
    FROM (SELECT COLUMNS(* EXCLUDE (arquivo_origem, updated))::text FROM bronze_clientes)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bronze_vendas', *
    FROM (SELECT COLUMNS(* EXCLUDE (arquivo_origem, updated))::text FROM bronze_vendas)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bronze_suporte', *
    FROM (SELECT COLUMNS(* EXCLUDE (arquivo_origem, updated))::text FROM bronze_suporte)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
