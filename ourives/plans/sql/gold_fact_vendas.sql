WITH {{clean_data}}
SELECT id_venda, id_cliente, (dense_rank() OVER (ORDER BY produto))::int AS id_produto, data_venda,
    quantidade, valor_total
FROM vendas
