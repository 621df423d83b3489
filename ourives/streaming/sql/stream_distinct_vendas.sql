SELECT DISTINCT * EXCLUDE (arquivo_origem, updated) REPLACE (trim(produto, ' ') AS produto)
FROM bronze_vendas
WHERE id_venda IS NOT NULL
