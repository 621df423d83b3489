valid_clientes AS (
    SELECT * FROM bronze_clientes
    WHERE id_cliente IS NOT NULL AND nome IS NOT NULL
      AND data_nascimento IS NOT NULL AND data_cadastro IS NOT NULL
),
valid_vendas AS (
    SELECT * FROM bronze_vendas
    WHERE id_venda IS NOT NULL AND id_cliente IS NOT NULL AND data_venda IS NOT NULL
      AND quantidade > 0 AND valor_total > 0
),
valid_suporte AS (
    SELECT * FROM bronze_suporte WHERE id_interacao IS NOT NULL AND id_cliente IS NOT NULL
),
ranked_clientes AS (
    SELECT *, row_number() OVER (
        PARTITION BY id_cliente
        ORDER BY updated DESC, arquivo_origem DESC, nome DESC, sexo DESC NULLS LAST,
            data_nascimento DESC, cidade DESC NULLS LAST, estado DESC NULLS LAST, data_cadastro DESC
    ) AS age
    FROM valid_clientes
),
ranked_vendas AS (
    SELECT *, row_number() OVER (
        PARTITION BY id_venda
        ORDER BY updated DESC, arquivo_origem DESC, id_cliente DESC, data_venda DESC,
            produto DESC NULLS LAST, quantidade DESC, valor_total DESC
    ) AS age
    FROM valid_vendas
),
ranked_suporte AS (
    SELECT *, row_number() OVER (
        PARTITION BY id_interacao
        ORDER BY updated DESC, arquivo_origem DESC, id_cliente DESC, canal DESC NULLS LAST,
            tipo_problema DESC NULLS LAST, tempo_resolucao DESC NULLS LAST,
            satisfacao_cliente DESC NULLS LAST
    ) AS age
    FROM valid_suporte
),
clientes AS (
    SELECT id_cliente, trim(nome, ' ') AS nome, trim(sexo, ' ') AS sexo, data_nascimento,
        trim(cidade, ' ') AS cidade, trim(estado, ' ') AS estado, data_cadastro
    FROM ranked_clientes
    WHERE age = 1
),
vendas AS (
    SELECT id_venda, id_cliente, data_venda, trim(produto, ' ') AS produto, quantidade, valor_total
    FROM ranked_vendas SEMI JOIN clientes USING (id_cliente)
    WHERE age = 1 AND produto IS NOT NULL
),
suporte AS (
    SELECT id_interacao, id_cliente, trim(canal, ' ') AS canal,
        trim(tipo_problema, ' ') AS tipo_problema, tempo_resolucao, satisfacao_cliente
    FROM ranked_suporte SEMI JOIN clientes USING (id_cliente)
    WHERE age = 1 AND tipo_problema IS NOT NULL
)
