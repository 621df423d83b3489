WITH {{clean_data_before_and_after}}
SELECT year(data_venda)::int AS ano, month(data_venda)::int AS mes, produto,
    sum(earlier)::bigint AS old_qtd_vendas,
    sum(earlier * quantidade)::bigint AS old_qtd_itens,
    sum(earlier * valor_total)::decimal(20, 2) AS old_receita_total,
    sum(later)::bigint AS qtd_vendas,
    sum(later * quantidade)::bigint AS qtd_itens,
    sum(later * valor_total)::decimal(20, 2) AS receita_total
FROM (
    SELECT *, 1 AS earlier, 0 AS later FROM vendas_before
    UNION ALL SELECT *, 0, 1 FROM vendas_after
)
GROUP BY 1, 2, 3
HAVING (old_qtd_vendas, old_qtd_itens, old_receita_total) <> (qtd_vendas, qtd_itens, receita_total)
