WITH days AS (
    SELECT tabela, updated::date AS day, count(*) AS loaded
    FROM (
        SELECT 'bronze_clientes' AS tabela, updated FROM bronze_clientes
        UNION ALL SELECT 'bronze_vendas', updated FROM bronze_vendas
        UNION ALL SELECT 'bronze_suporte', updated FROM bronze_suporte
    )
    GROUP BY ALL
)
SELECT later.tabela, earlier.day + 1 AS gap_start, later.day - 1 AS gap_end,
    (later.day - earlier.day - 1)::int AS gap_days, later.loaded AS rows_after
FROM days AS later
ASOF JOIN days AS earlier ON later.tabela = earlier.tabela AND later.day > earlier.day
WHERE gap_days > 0
