all_clientes AS (
    FROM bronze_clientes
    UNION ALL SELECT *, TIMESTAMP 'infinity' FROM ({{bronze_ingest_clientes}})
),
all_vendas AS (
    FROM bronze_vendas
    UNION ALL SELECT *, TIMESTAMP 'infinity' FROM ({{bronze_ingest_vendas}})
),
all_suporte AS (
    FROM bronze_suporte
    UNION ALL SELECT *, TIMESTAMP 'infinity' FROM ({{bronze_ingest_suporte}})
)
