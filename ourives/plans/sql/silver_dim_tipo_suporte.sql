SELECT DISTINCT (dense_rank() OVER (ORDER BY tipo_problema))::int AS id_tipo_suporte, *
FROM (SELECT trim(tipo_problema, ' ') AS tipo_problema FROM bronze_suporte)
WHERE tipo_problema IS NOT NULL
