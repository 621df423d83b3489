WITH {{clean_data}}
SELECT year(data_venda)::int AS ano, month(data_venda)::int AS mes, produto,
    count(*) AS qtd_vendas, sum(quantidade)::bigint AS qtd_itens,
    sum(valor_total)::decimal(20, 2) AS receita_total, receita_total / qtd_vendas AS ticket_medio
FROM vendas
GROUP BY 1, 2, 3
