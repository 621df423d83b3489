WITH {{clean_data}},
bought AS (
    SELECT *, count(*) OVER (PARTITION BY produto) AS buyers,
        count(DISTINCT id_cliente) OVER () AS everyone
    FROM (SELECT DISTINCT id_cliente, produto FROM vendas)
)
SELECT a.produto AS produto_a, b.produto AS produto_b, a.buyers AS buyers_a, b.buyers AS buyers_b,
    count(*) AS buyers_both,
    count(*) / a.buyers AS confidence,
    count(*) * a.everyone / (a.buyers * b.buyers) AS lift
FROM bought AS a JOIN bought AS b ON a.id_cliente = b.id_cliente AND a.produto < b.produto
GROUP BY a.produto, b.produto, a.buyers, b.buyers, a.everyone
HAVING count(*) >= 3
