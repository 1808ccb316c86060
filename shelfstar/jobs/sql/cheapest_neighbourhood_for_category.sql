SELECT cd_bairro, ds_bairro, avg_price FROM (
    SELECT cd_bairro, ds_bairro, sum(vl_preco_pesquisado)::DOUBLE / count(vl_preco_pesquisado) AS avg_price
    FROM star WHERE ds_categoria = 'HORTIFRUTIGRANJEIROS' GROUP BY cd_bairro, ds_bairro) g
WHERE avg_price IS NOT NULL ORDER BY avg_price, cd_bairro, ds_bairro LIMIT 1
