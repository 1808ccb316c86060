SELECT ds_categoria, sum(vl_preco_pesquisado)::DOUBLE / count(vl_preco_pesquisado) AS avg_price
FROM star GROUP BY ds_categoria
