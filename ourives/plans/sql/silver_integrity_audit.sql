WITH {{clean_data}}
SELECT verificacao, 0::bigint AS qtd, qtd_bronze
FROM (
    UNPIVOT (
        SELECT
            (SELECT count(*) FROM bronze_vendas ANTI JOIN clientes USING (id_cliente))
                AS vendas_sem_cliente,
            (SELECT count(*) - count(produto) FROM bronze_vendas) AS vendas_sem_produto,
            (SELECT count(*) FROM bronze_suporte ANTI JOIN clientes USING (id_cliente))
                AS suporte_sem_cliente,
            (SELECT count(*) - count(tipo_problema) FROM bronze_suporte) AS suporte_sem_tipo
    ) ON COLUMNS(*) INTO NAME verificacao VALUE qtd_bronze
)
