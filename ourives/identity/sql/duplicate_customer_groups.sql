WITH RECURSIVE {{clean_data}},
named AS (
    SELECT *,
        nullif(nullif(regexp_replace(upper(nome), ' +', ' ', 'g'), ''), 'NÃO INFORMADO') AS name
    FROM clientes
),
links AS (
    SELECT a.id_cliente AS source, b.id_cliente AS target
    FROM named AS a JOIN named AS b USING (name, data_nascimento)
    UNION
    SELECT a.id_cliente, b.id_cliente
    FROM named AS a JOIN named AS b USING (name, cidade, estado)
    UNION
    SELECT a.id_cliente, b.id_cliente
    FROM named AS a JOIN named AS b USING (data_nascimento, data_cadastro, cidade, estado)
),
reach AS (
    SELECT id_cliente, id_cliente AS other FROM clientes
    UNION
    SELECT id_cliente, target FROM reach JOIN links ON other = source
)
SELECT id_cliente, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id_cliente
