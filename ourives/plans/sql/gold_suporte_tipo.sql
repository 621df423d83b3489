WITH {{clean_data}}
SELECT tipo_problema, canal, count(*) AS qtd_chamados,
    mean(tempo_resolucao) AS tempo_medio_resolucao, mean(satisfacao_cliente) AS satisfacao_media
FROM suporte
GROUP BY ALL
