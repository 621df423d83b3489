WITH {{parsed_files}}
SELECT record['id_cliente']::bigint AS id_cliente,
    record['nome'] AS nome,
    record['sexo'] AS sexo,
    record['data_nascimento']::date AS data_nascimento,
    record['cidade'] AS cidade,
    record['estado'] AS estado,
    record['data_cadastro']::date AS data_cadastro,
    file_name AS arquivo_origem
FROM records
WHERE feed = 'clientes' AND NOT rewritten
