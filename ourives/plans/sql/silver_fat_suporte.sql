WITH {{clean_data}}
SELECT id_interacao, id_cliente, canal, id_tipo_suporte, tipo_problema, tempo_resolucao,
    floor(tempo_resolucao / 60)::bigint AS horas,
    (sign(tempo_resolucao) * (abs(tempo_resolucao::bigint) % 60))::int AS minutos
FROM suporte JOIN ({{silver_dim_tipo_suporte}}) USING (tipo_problema)
