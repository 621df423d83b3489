WITH {{clean_data}},
ratings AS (
    SELECT id_cliente, (sum(satisfacao_cliente) // count(*))::text AS rating
    FROM suporte
    WHERE satisfacao_cliente BETWEEN 1 AND 5
    GROUP BY id_cliente
)
SELECT IF(profile.qtd_chamados = 0, 'no_tickets', coalesce(rating, 'unrated')) AS band,
    count(*) AS customers,
    count(*) FILTER (profile.qtd_vendas > 0) AS buyers,
    sum(profile.qtd_chamados)::bigint AS qtd_chamados,
    sum(profile.qtd_vendas)::bigint AS qtd_vendas,
    sum(profile.receita_total)::decimal(20, 2) AS receita_total,
    mean(profile.receita_total) AS revenue_per_customer
FROM ({{gold_cliente_360}}) AS profile LEFT JOIN ratings USING (id_cliente)
GROUP BY 1
