WITH {{clean_data}}
SELECT data, year(data)::int AS ano, month(data)::int AS mes, quarter(data)::int AS trimestre,
    monthname(data) AS nome_mes, dayofweek(data)::int + 1 AS dia_semana,
    dayname(data) AS nome_dia_semana
FROM (SELECT DISTINCT data_venda AS data FROM vendas)
