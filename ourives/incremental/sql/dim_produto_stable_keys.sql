SELECT (row_number() OVER (ORDER BY first_seen, produto))::int AS id_produto, *
FROM (
    SELECT trim(produto, ' ') AS produto, min(updated) AS first_seen FROM bronze_vendas GROUP BY 1
)
WHERE produto IS NOT NULL
