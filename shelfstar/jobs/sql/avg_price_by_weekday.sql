SELECT nu_dia_da_semana, ds_dia_da_semana,
       sum(vl_preco_pesquisado)::DOUBLE / count(vl_preco_pesquisado) AS avg_price
FROM star GROUP BY nu_dia_da_semana, ds_dia_da_semana
