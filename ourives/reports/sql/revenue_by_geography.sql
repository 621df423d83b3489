SELECT place.*, count(id_cliente) AS customers,
    coalesce(sum(qtd_vendas), 0)::bigint AS qtd_vendas,
    coalesce(sum(receita_total), 0)::decimal(20, 2) AS receita_total,
    coalesce(sum(qtd_chamados), 0)::bigint AS qtd_chamados
FROM ({{silver_dim_geografia}}) AS place
FULL JOIN ({{gold_cliente_360}}) AS profile
    ON place.cidade = profile.cidade AND place.estado = profile.estado
GROUP BY ALL
