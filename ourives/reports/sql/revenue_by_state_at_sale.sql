WITH {{clean_data}},
credited AS (
    SELECT id_cliente, data_venda, valor_total,
        trim(
            IF(min(updated)::date <= data_venda,
               first(estado ORDER BY age) FILTER (updated::date <= data_venda),
               first(estado ORDER BY updated, age)),
            ' '
        ) AS state_then
    FROM vendas JOIN ranked_clientes USING (id_cliente)
    GROUP BY id_venda, id_cliente, data_venda, valor_total
)
SELECT year(data_venda)::int AS ano, state_then AS estado, count(*) AS qtd_vendas,
    sum(valor_total)::decimal(20, 2) AS receita_total,
    count(*) FILTER (state_then IS DISTINCT FROM clientes.estado) AS moved_sales
FROM credited JOIN clientes USING (id_cliente)
GROUP BY 1, 2
