SELECT row_number() OVER (ORDER BY n_obs DESC, cd_produto)::INT AS position, cd_produto, ds_produto,
       ds_categoria, n_obs, avg_price
FROM (SELECT cd_produto, ds_produto, ds_categoria, count(*)::BIGINT AS n_obs,
             sum(vl_preco_pesquisado)::DOUBLE / count(vl_preco_pesquisado) AS avg_price
      FROM star GROUP BY cd_produto, ds_produto, ds_categoria) g
ORDER BY n_obs DESC, cd_produto LIMIT 10
