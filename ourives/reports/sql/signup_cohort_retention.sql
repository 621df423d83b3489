WITH {{clean_data}},
members AS (
    SELECT id_cliente, date_trunc('month', data_cadastro)::date AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM clientes
)
SELECT cohort_month, date_diff('month', cohort_month, data_venda)::int AS month_offset, cohort_size,
    count(DISTINCT id_cliente) AS buyers, sum(valor_total)::decimal(20, 2) AS receita_total,
    buyers / cohort_size AS retention
FROM vendas JOIN members USING (id_cliente)
GROUP BY 1, 2, 3
