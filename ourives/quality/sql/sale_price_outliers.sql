WITH {{clean_data}},
priced AS (
    SELECT id_venda, produto,
        (round((valor_total * 100)::bigint / quantidade)::bigint * 0.01)::decimal(10, 2)
            AS unit_price
    FROM vendas
),
medians AS (
    SELECT produto, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY produto
)
SELECT *, IF(unit_price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (produto)
WHERE unit_price > 5 * median_price OR 5 * unit_price < median_price
