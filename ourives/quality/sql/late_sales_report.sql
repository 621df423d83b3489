WITH first_rows AS (
    SELECT updated, updated::date - data_venda AS lag,
        max(updated) OVER (PARTITION BY id_venda) > updated AS came_again
    FROM bronze_vendas
    WHERE id_venda IS NOT NULL AND data_venda IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_venda ORDER BY updated, data_venda) = 1
)
SELECT date_trunc('month', updated)::date AS load_month,
    count(*) AS qtd_vendas,
    count(*) FILTER (lag < 0) AS future_dated,
    count(*) FILTER (lag IN (0, 1)) AS on_time,
    count(*) FILTER (lag BETWEEN 2 AND 30) AS late,
    count(*) FILTER (lag > 30) AS very_late,
    max(lag)::int AS max_lag_days,
    count(*) FILTER (came_again) AS sent_again
FROM first_rows
GROUP BY ALL
