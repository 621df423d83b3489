WITH {{clean_data}}
SELECT day AS data_venda,
    (sum(valor_total) FILTER (vendas.data_venda = day))::decimal(20, 2) AS receita_total,
    count(DISTINCT id_cliente) FILTER (vendas.data_venda = day) AS buyers,
    sum(valor_total)::decimal(20, 2) AS revenue_30d,
    count(DISTINCT id_cliente) AS buyers_30d
FROM (SELECT DISTINCT data_venda AS day FROM vendas)
JOIN vendas ON vendas.data_venda BETWEEN day - 29 AND day
GROUP BY day
