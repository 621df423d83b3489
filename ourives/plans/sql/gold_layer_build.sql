UNPIVOT (
    WITH {{clean_data}}
    SELECT (SELECT count(*) FROM clientes) AS dim_cliente,
        (SELECT count(DISTINCT data_venda) FROM vendas) AS dim_data,
        (SELECT count(DISTINCT produto) FROM vendas) AS dim_produto,
        (SELECT count(DISTINCT tipo_problema) FROM suporte) AS dim_tipo_suporte,
        (SELECT count(*) FROM vendas) AS fact_vendas,
        (SELECT count(*) FROM suporte) AS fact_suporte,
        (SELECT count(DISTINCT (last_day(data_venda), produto)) FROM vendas) AS gold_vendas_produto,
        (SELECT count(DISTINCT id_cliente) FROM vendas) AS gold_ranking_clientes,
        (SELECT count(DISTINCT (tipo_problema, canal)) FROM suporte) AS gold_suporte_tipo
) ON COLUMNS(*) INTO NAME tabela VALUE total
