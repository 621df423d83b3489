WITH {{clean_data}},
mentions AS (
    SELECT id_cliente, updated, true AS is_sale, valor_total FROM bronze_vendas
    UNION ALL SELECT id_cliente, updated, false, NULL FROM bronze_suporte
)
SELECT id_cliente,
    CASE WHEN id_cliente IS NULL THEN 'null_id'
         WHEN id_cliente IN (SELECT id_cliente FROM bronze_clientes) THEN 'rejected'
         ELSE 'absent' END AS cause,
    count(*) FILTER (is_sale) AS sale_rows,
    count(*) FILTER (NOT is_sale) AS ticket_rows,
    coalesce(sum(valor_total), 0)::decimal(20, 2) AS sale_amount,
    min(updated) AS first_seen
FROM mentions ANTI JOIN clientes USING (id_cliente)
GROUP BY id_cliente
