WITH {{clean_data}},
known AS (SELECT id_cliente, min(updated) AS since FROM valid_clientes GROUP BY id_cliente)
SELECT routed.*, CASE WHEN route = 'accepted' AND since > updated THEN since END AS released_at
FROM ({{stream_vendas_integrity}}) AS routed
LEFT JOIN known USING (id_cliente)
