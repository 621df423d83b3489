WITH {{parsed_files}}
SELECT record['id_interacao']::bigint AS id_interacao,
    record['id_cliente']::bigint AS id_cliente,
    record['canal'] AS canal,
    record['tipo_problema'] AS tipo_problema,
    record['tempo_resolucao']::int AS tempo_resolucao,
    record['satisfacao_cliente']::int AS satisfacao_cliente,
    file_name AS arquivo_origem
FROM records
WHERE feed = 'suporte' AND NOT rewritten
