WITH {{clean_data}}
SELECT * FROM suporte
