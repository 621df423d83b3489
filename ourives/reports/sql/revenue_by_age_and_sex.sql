WITH {{clean_data}},
sales AS (
    SELECT *, year(data_venda) - year(data_nascimento)
        - (strftime(data_venda, '%m%d') < strftime(data_nascimento, '%m%d'))::int AS years
    FROM vendas JOIN clientes USING (id_cliente)
)
SELECT sexo, IF(years >= 0, years // 10 * 10, NULL)::int AS age_band, count(*) AS qtd_vendas,
    count(DISTINCT id_cliente) AS buyers, sum(valor_total)::decimal(20, 2) AS receita_total,
    mean(valor_total) AS ticket_medio
FROM sales
GROUP BY ALL
