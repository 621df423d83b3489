WITH {{clean_data}},
totals AS (
    SELECT ['bronze'] AS stages, count(*) AS sales, sum(valor_total) AS revenue FROM bronze_vendas
    UNION ALL SELECT ['valid'], count(*), sum(valor_total) FROM valid_vendas
    UNION ALL SELECT ['latest'], count(*), sum(valor_total) FROM ranked_vendas WHERE age = 1
    UNION ALL
    SELECT ['silver_vendas', 'fat_vendas', 'fact_vendas', 'gold_vendas_produto',
            'gold_ranking_clientes', 'vw_cliente_360'],
        count(*), sum(valor_total)
    FROM vendas
)
SELECT unnest(stages) AS stage, sales AS qtd_vendas,
    coalesce(revenue, 0)::decimal(20, 2) AS receita_total
FROM totals
