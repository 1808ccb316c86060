SELECT p.cd_produto, p.ds_produto, p.ds_categoria, coalesce(s.n_obs, 0)::BIGINT AS n_obs, s.avg_price
FROM d_produto p
LEFT JOIN (SELECT cd_produto, count(*) AS n_obs,
                  sum(vl_preco_pesquisado)::DOUBLE / count(vl_preco_pesquisado) AS avg_price
           FROM star GROUP BY cd_produto) s ON s.cd_produto = p.cd_produto
WHERE p.sk_produto > 0 AND contains(lower(p.ds_produto), lower('arroz'))
