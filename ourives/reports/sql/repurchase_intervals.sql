WITH {{clean_data}},
days AS (
    SELECT *, data_venda - lag(data_venda) OVER (PARTITION BY id_cliente ORDER BY data_venda) AS gap
    FROM (SELECT DISTINCT id_cliente, data_venda FROM vendas)
)
SELECT id_cliente, count(*) AS purchase_days, min(data_venda) AS first_sale,
    max(data_venda) AS last_sale, median(gap) AS median_gap_days, max(gap)::int AS max_gap_days
FROM days
GROUP BY id_cliente
HAVING count(*) > 1
