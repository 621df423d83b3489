WITH {{clean_data}},
loads AS (
    SELECT id_cliente, updated,
        {nome: trim(nome, ' '), sexo: trim(sexo, ' '), data_nascimento: data_nascimento,
         cidade: trim(cidade, ' '), estado: trim(estado, ' '), data_cadastro: data_cadastro}
            AS record
    FROM ranked_clientes
    QUALIFY age = min(age) OVER (PARTITION BY id_cliente, updated)
),
versions AS (
    FROM loads
    QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY id_cliente ORDER BY updated)
)
SELECT id_cliente, record.*, (row_number() OVER in_order)::int AS version_no,
    updated AS valid_from, lead(updated) OVER in_order AS valid_to
FROM versions
WINDOW in_order AS (PARTITION BY id_cliente ORDER BY updated)
