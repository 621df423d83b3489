SELECT unnest(['bronze_clientes', 'bronze_vendas', 'bronze_suporte']) AS tabela,
    unnest([
        (SELECT count(*) FROM bronze_clientes),
        (SELECT count(*) FROM bronze_vendas),
        (SELECT count(*) FROM bronze_suporte)
    ]) AS total
