WITH {{clean_data}}
SELECT clientes.*, arg_min(arquivo_origem, age) AS arquivo_origem, max(updated) AS updated,
    count(*) AS versions
FROM clientes JOIN ranked_clientes USING (id_cliente)
GROUP BY ALL
