SELECT 'produto' AS dimension, label, silver_id, gold_id
FROM ({{silver_dim_produto}}) AS silver(silver_id, label)
LEFT JOIN ({{gold_dim_produto}}) AS gold(gold_id, label) USING (label)
UNION ALL
SELECT 'tipo_problema', label, silver_id, gold_id
FROM ({{silver_dim_tipo_suporte}}) AS silver(silver_id, label)
LEFT JOIN ({{gold_dim_tipo_suporte}}) AS gold(gold_id, label) USING (label)
