WITH months AS (SELECT produto, ano, mes, receita_total FROM ({{gold_vendas_produto}}))
SELECT this.*,
    coalesce(month_ago.receita_total, 0) AS previous_month,
    coalesce(year_ago.receita_total, 0) AS previous_year,
    this.receita_total / month_ago.receita_total AS month_ratio,
    this.receita_total / year_ago.receita_total AS year_ratio,
    (sum(this.receita_total) OVER (PARTITION BY this.produto, this.ano ORDER BY this.mes))
        ::decimal(20, 2) AS year_to_date
FROM months AS this
LEFT JOIN months AS month_ago
    ON month_ago.produto = this.produto
    AND month_ago.ano * 12 + month_ago.mes = this.ano * 12 + this.mes - 1
LEFT JOIN months AS year_ago
    ON year_ago.produto = this.produto AND year_ago.ano = this.ano - 1 AND year_ago.mes = this.mes
