UNPIVOT (
    SELECT (SELECT count(*) FROM ({{silver_dim_clientes}})) AS dim_clientes,
        (SELECT count(*) FROM ({{silver_dim_geografia}})) AS dim_geografia,
        (SELECT count(*) FROM ({{silver_dim_tipo_suporte}})) AS dim_tipo_suporte,
        (SELECT count(*) FROM ({{silver_dim_produto}})) AS dim_produto,
        (SELECT count(*) FROM ({{silver_fat_vendas}})) AS fat_vendas,
        (SELECT count(*) FROM ({{silver_fat_suporte}})) AS fat_suporte
) ON COLUMNS(*) INTO NAME tabela VALUE total_registros
