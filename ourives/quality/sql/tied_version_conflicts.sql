WITH {{clean_data}},
versions AS (
    SELECT 'bronze_clientes' AS tabela, id_cliente AS record_id, updated,
        ['nome', 'sexo', 'data_nascimento', 'cidade', 'estado', 'data_cadastro'] AS names,
        [nome, sexo, data_nascimento::text, cidade, estado, data_cadastro::text] AS stored
    FROM valid_clientes
    UNION ALL
    SELECT 'bronze_vendas', id_venda, updated,
        ['id_cliente', 'data_venda', 'produto', 'quantidade', 'valor_total'],
        [id_cliente::text, data_venda::text, produto, quantidade::text, valor_total::text]
    FROM valid_vendas
    UNION ALL
    SELECT 'bronze_suporte', id_interacao, updated,
        ['id_cliente', 'canal', 'tipo_problema', 'tempo_resolucao', 'satisfacao_cliente'],
        [id_cliente::text, canal, tipo_problema, tempo_resolucao::text, satisfacao_cliente::text]
    FROM valid_suporte
),
newest AS (
    SELECT tabela, record_id, updated, names, list([trim(cell, ' ') FOR cell IN stored]) AS tied
    FROM versions
    GROUP BY tabela, record_id, updated, names
    QUALIFY updated = max(updated) OVER (PARTITION BY tabela, record_id)
)
SELECT tabela, record_id, updated, len(tied) AS tied_rows, list_unique(tied)::bigint AS variants,
    array_to_string(
        list_filter(names, lambda name, i: list_unique([[cells[i]] FOR cells IN tied]) > 1), ','
    ) AS differing_columns
FROM newest
WHERE variants > 1
