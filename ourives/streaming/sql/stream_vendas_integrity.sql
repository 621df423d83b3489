WITH {{clean_data}},
usable AS (FROM valid_vendas WHERE produto IS NOT NULL)
SELECT *, 'accepted' AS route FROM usable SEMI JOIN clientes USING (id_cliente)
UNION ALL SELECT *, 'held' FROM usable ANTI JOIN clientes USING (id_cliente)
UNION ALL SELECT *, 'rejected' FROM (FROM bronze_vendas EXCEPT ALL FROM usable)
