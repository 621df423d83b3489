WITH {{clean_data}}
SELECT *,
    CASE WHEN id_cliente IS NULL THEN 'null_id'
         WHEN nome IS NULL THEN 'null_name'
         WHEN data_nascimento IS NULL THEN 'null_birth_date'
         ELSE 'null_signup_date' END AS reason
FROM (FROM bronze_clientes EXCEPT ALL FROM valid_clientes)
UNION ALL
SELECT * EXCLUDE (age), 'superseded' FROM ranked_clientes WHERE age > 1
