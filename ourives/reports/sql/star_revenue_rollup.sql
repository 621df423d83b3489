WITH {{clean_data}},
sales AS (
    SELECT *, unnest(['estado', 'trimestre', 'ano', 'total']) AS grain
    FROM vendas JOIN clientes USING (id_cliente)
)
SELECT grain,
    IF(grain <> 'total', year(data_venda), NULL)::int AS ano,
    IF(grain IN ('estado', 'trimestre'), quarter(data_venda), NULL)::int AS trimestre,
    IF(grain = 'estado', estado, NULL) AS estado,
    count(*) AS qtd_vendas, sum(quantidade)::bigint AS qtd_itens,
    sum(valor_total)::decimal(20, 2) AS receita_total, count(DISTINCT id_cliente) AS buyers
FROM sales
GROUP BY 1, 2, 3, 4
