SELECT tabela, ano, mes, produto, id_cliente, nome, estado, tipo_problema, canal,
    qtd_vendas, qtd_itens, receita_total, ticket_medio, ranking_receita,
    qtd_chamados, tempo_medio_resolucao, satisfacao_media
FROM (
    SELECT 'gold_vendas_produto' AS tabela, * FROM ({{gold_vendas_produto}})
    UNION ALL BY NAME SELECT 'gold_ranking_clientes' AS tabela, * FROM ({{gold_ranking_clientes}})
    UNION ALL BY NAME SELECT 'gold_suporte_tipo' AS tabela, * FROM ({{gold_suporte_tipo}})
)
