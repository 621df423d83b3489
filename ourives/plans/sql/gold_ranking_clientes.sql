SELECT id_cliente, nome, estado, qtd_vendas, receita_total, ticket_medio,
    (rank() OVER (ORDER BY receita_total DESC))::int AS ranking_receita
FROM ({{gold_cliente_360}})
WHERE qtd_vendas > 0
