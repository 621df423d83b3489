SELECT DISTINCT (dense_rank() OVER (ORDER BY produto))::int AS id_produto, *
FROM (SELECT trim(produto, ' ') AS produto FROM bronze_vendas)
WHERE produto IS NOT NULL
