WITH {{clean_data}}
SELECT * FROM vendas
