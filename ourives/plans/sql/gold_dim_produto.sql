WITH {{clean_data}}
SELECT DISTINCT (dense_rank() OVER (ORDER BY produto))::int AS id_produto, produto FROM vendas
