WITH {{clean_data}}
SELECT canal, count(*) AS qtd_chamados,
    count(*) - count(tempo_resolucao) AS no_minutes,
    count(*) FILTER (tempo_resolucao < 0) AS negative_minutes,
    count(*) - count(satisfacao_cliente) AS no_rating,
    count(*) FILTER (satisfacao_cliente NOT BETWEEN 1 AND 5) AS bad_rating,
    mean(tempo_resolucao) FILTER (tempo_resolucao >= 0) AS mean_minutes,
    mean(satisfacao_cliente) FILTER (satisfacao_cliente BETWEEN 1 AND 5) AS mean_rating
FROM suporte
GROUP BY canal
