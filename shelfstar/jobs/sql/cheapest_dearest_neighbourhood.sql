, g AS (
    SELECT cd_bairro, ds_bairro, sum(vl_preco_pesquisado)::DOUBLE / count(vl_preco_pesquisado) AS avg_price
    FROM star GROUP BY cd_bairro, ds_bairro
)
(SELECT 'lowest' AS extreme, cd_bairro, ds_bairro, avg_price FROM g WHERE avg_price IS NOT NULL
 ORDER BY avg_price, cd_bairro, ds_bairro LIMIT 1)
UNION ALL
(SELECT 'highest', cd_bairro, ds_bairro, avg_price FROM g WHERE avg_price IS NOT NULL
 ORDER BY avg_price DESC, cd_bairro, ds_bairro LIMIT 1)
