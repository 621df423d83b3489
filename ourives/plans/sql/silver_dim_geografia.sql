SELECT DISTINCT (dense_rank() OVER (ORDER BY cidade, estado))::int AS id_geografia, *
FROM (SELECT trim(cidade, ' ') AS cidade, trim(estado, ' ') AS estado FROM bronze_clientes)
WHERE COLUMNS(*) IS NOT NULL
