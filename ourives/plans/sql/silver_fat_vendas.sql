WITH {{clean_data}}
SELECT id_venda, id_cliente, strftime(data_venda, '%d-%m-%Y') AS data_venda, id_produto, produto,
    quantidade, 'R$ ' || valor_total AS valor_total
FROM vendas JOIN ({{silver_dim_produto}}) USING (produto)
