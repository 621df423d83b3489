early_clientes AS (FROM bronze_clientes WHERE updated < '2024-10-01'),
early_vendas AS (FROM bronze_vendas WHERE updated < '2024-10-01'),
clientes_before AS (
    WITH bronze_clientes AS (FROM early_clientes) FROM ({{silver_clientes}})
),
vendas_before AS (
    WITH bronze_clientes AS (FROM early_clientes), bronze_vendas AS (FROM early_vendas)
    FROM ({{silver_vendas}})
),
clientes_after AS ({{silver_clientes}}),
vendas_after AS ({{silver_vendas}})
