WITH RECURSIVE {{clean_data}},
needed AS (SELECT greatest(20, count(DISTINCT id_cliente) / 50) FROM vendas),
products AS (
    SELECT produto, list(DISTINCT id_cliente) AS owners
    FROM vendas
    GROUP BY produto
    HAVING count(DISTINCT id_cliente) >= (FROM needed)
),
bundles AS (
    SELECT [produto] AS produtos, owners FROM products
    UNION ALL
    SELECT list_append(produtos, produto), list_intersect(bundles.owners, products.owners) AS shared
    FROM bundles JOIN products ON produto > produtos[-1]
    WHERE len(shared) >= (FROM needed)
)
SELECT produtos, len(produtos)::int AS set_size, len(owners) AS buyers
FROM bundles
WHERE set_size > 1
