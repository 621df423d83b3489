WITH {{clean_data_before_and_after}}
SELECT *, 'unchanged' AS outcome FROM (FROM clientes_after INTERSECT FROM clientes_before)
UNION ALL
SELECT *, IF(id_cliente IN (SELECT id_cliente FROM clientes_before), 'updated', 'inserted')
FROM (FROM clientes_after EXCEPT FROM clientes_before)
