WITH {{clean_data_before_and_after}}
SELECT *, IF(id_venda IN (SELECT id_venda FROM vendas_before), 'update', 'insert') AS change_type
FROM (FROM vendas_after EXCEPT FROM vendas_before)
UNION ALL
SELECT *, 'delete' FROM vendas_before ANTI JOIN vendas_after USING (id_venda)
