WITH {{clean_data}}
SELECT *,
    CASE WHEN id_venda IS NULL THEN 'null_id'
         WHEN id_cliente IS NULL THEN 'null_customer'
         WHEN data_venda IS NULL THEN 'null_date'
         WHEN coalesce(quantidade, 0) <= 0 THEN 'bad_quantity'
         ELSE 'bad_amount' END AS reason
FROM (FROM bronze_vendas EXCEPT ALL FROM valid_vendas)
UNION ALL
SELECT * EXCLUDE (age),
    CASE WHEN age > 1 THEN 'superseded'
         WHEN id_cliente NOT IN (SELECT id_cliente FROM clientes) THEN 'unknown_customer'
         ELSE 'null_product' END
FROM ranked_vendas
WHERE age > 1 OR id_venda NOT IN (SELECT id_venda FROM vendas)
