WITH {{clean_data}}
SELECT * EXCLUDE (cidade, estado) REPLACE (
    strftime(data_nascimento, '%d-%m-%Y') AS data_nascimento,
    strftime(data_cadastro, '%d-%m-%Y') AS data_cadastro
)
FROM clientes
