WITH {{clean_data}}
SELECT id_interacao, id_cliente,
    (dense_rank() OVER (ORDER BY tipo_problema))::int AS id_tipo_suporte,
    canal, tempo_resolucao, satisfacao_cliente
FROM suporte
