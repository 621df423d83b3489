WITH loaded AS (
    SELECT 'bronze_clientes' AS tabela, arquivo_origem FROM bronze_clientes
    UNION ALL SELECT 'bronze_vendas', arquivo_origem FROM bronze_vendas
    UNION ALL SELECT 'bronze_suporte', arquivo_origem FROM bronze_suporte
),
lost AS (
    SELECT 'bronze_clientes' AS tabela, arquivo_origem, reason
    FROM ({{rejected_customers_quarantine}})
    UNION ALL SELECT 'bronze_vendas', arquivo_origem, reason FROM ({{rejected_sales_quarantine}})
    UNION ALL SELECT 'bronze_suporte', arquivo_origem, reason FROM ({{rejected_tickets_quarantine}})
),
counts AS (
    SELECT tabela, arquivo_origem, total,
        count(reason) AS rejected,
        count(*) FILTER (reason = 'superseded') AS superseded,
        count(*) FILTER (reason IN ('unknown_customer', 'null_product', 'null_issue_type'))
            AS unmatched
    FROM (SELECT *, count(*) AS total FROM loaded GROUP BY ALL)
    LEFT JOIN lost USING (tabela, arquivo_origem)
    GROUP BY ALL
)
SELECT tabela, arquivo_origem, total, rejected - superseded - unmatched AS invalid, superseded,
    unmatched, total - rejected AS clean
FROM counts
