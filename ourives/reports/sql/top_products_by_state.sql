WITH {{clean_data}},
products AS (
    SELECT year(data_venda)::int AS ano, estado, produto, count(*) AS qtd_vendas,
        sum(valor_total)::decimal(20, 2) AS receita_total
    FROM vendas JOIN clientes USING (id_cliente)
    GROUP BY ALL
)
SELECT *,
    (rank() OVER (PARTITION BY ano, estado ORDER BY receita_total DESC))::int AS ranking_receita,
    receita_total / sum(receita_total) OVER (PARTITION BY ano, estado) AS revenue_share
FROM products
QUALIFY ranking_receita <= 5
