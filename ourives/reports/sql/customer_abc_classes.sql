WITH {{clean_data}},
buyers AS (
    SELECT id_cliente, sum(valor_total)::decimal(20, 2) AS receita_total FROM vendas GROUP BY 1
),
running AS (
    SELECT *,
        (sum(receita_total) OVER (ORDER BY receita_total DESC, id_cliente))::decimal(20, 2)
            AS running_revenue,
        sum(receita_total) OVER () AS grand_total
    FROM buyers
)
SELECT * EXCLUDE (grand_total),
    CASE WHEN running_revenue - receita_total < 0.80 * grand_total THEN 'A'
         WHEN running_revenue - receita_total < 0.95 * grand_total THEN 'B'
         ELSE 'C' END AS abc_class
FROM running
