WITH {{clean_data}}
SELECT clientes.*,
    count(id_venda) AS qtd_vendas,
    coalesce(sum(valor_total), 0)::decimal(20, 2) AS receita_total,
    coalesce(mean(valor_total), 0) AS ticket_medio,
    count(id_interacao) AS qtd_chamados,
    coalesce(mean(tempo_resolucao), 0) AS tempo_medio_resolucao,
    coalesce(mean(satisfacao_cliente), 0) AS satisfacao_media
FROM clientes LEFT JOIN (FROM vendas UNION ALL BY NAME FROM suporte) USING (id_cliente)
GROUP BY ALL
