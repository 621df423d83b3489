WITH {{history_and_new_files}}
SELECT * FROM (
    WITH bronze_clientes AS (FROM all_clientes),
        bronze_vendas AS (FROM all_vendas),
        bronze_suporte AS (FROM all_suporte)
    SELECT * FROM ({{gold_cliente_360}})
)
