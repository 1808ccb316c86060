, basket AS (
    SELECT cd_produto FROM star WHERE cd_produto > 0 GROUP BY cd_produto ORDER BY count(*) DESC, cd_produto LIMIT 5
), per_item AS (
    SELECT cd_bairro, ds_bairro, cd_produto, sum(vl_preco_pesquisado)::DOUBLE / count(vl_preco_pesquisado) AS avg_price,
           count(*) AS n
    FROM star WHERE cd_produto IN (SELECT cd_produto FROM basket) AND vl_preco_pesquisado IS NOT NULL
    GROUP BY cd_bairro, ds_bairro, cd_produto
)
SELECT cd_bairro, ds_bairro, sum(avg_price) AS basket_cost, sum(n)::BIGINT AS n_obs
FROM per_item GROUP BY cd_bairro, ds_bairro HAVING count(*) = (SELECT count(*) FROM basket)
