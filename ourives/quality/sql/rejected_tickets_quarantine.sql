WITH {{clean_data}}
SELECT *, IF(id_interacao IS NULL, 'null_id', 'null_customer') AS reason
FROM (FROM bronze_suporte EXCEPT ALL FROM valid_suporte)
UNION ALL
SELECT * EXCLUDE (age),
    CASE WHEN age > 1 THEN 'superseded'
         WHEN id_cliente NOT IN (SELECT id_cliente FROM clientes) THEN 'unknown_customer'
         ELSE 'null_issue_type' END
FROM ranked_suporte
WHERE age > 1 OR id_interacao NOT IN (SELECT id_interacao FROM suporte)
