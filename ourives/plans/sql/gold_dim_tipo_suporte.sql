WITH {{clean_data}}
SELECT DISTINCT (dense_rank() OVER (ORDER BY tipo_problema))::int AS id_tipo_suporte, tipo_problema
FROM suporte
