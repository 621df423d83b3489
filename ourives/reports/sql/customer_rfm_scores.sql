WITH {{clean_data}},
buyers AS (
    SELECT id_cliente, max(data_venda) AS last_sale, count(*) AS qtd_vendas,
        sum(valor_total)::decimal(20, 2) AS receita_total
    FROM vendas
    GROUP BY id_cliente
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_sale) - 1) // count(*) OVER ())::int AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY qtd_vendas) - 1) // count(*) OVER ())::int AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY receita_total) - 1) // count(*) OVER ())::int AS m_score
FROM buyers
