WITH {{clean_data}}
SELECT * FROM clientes
