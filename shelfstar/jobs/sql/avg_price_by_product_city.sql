SELECT cd_produto, ds_produto, no_cidade,
       sum(vl_preco_pesquisado)::DOUBLE / count(vl_preco_pesquisado) AS avg_price, count(*)::BIGINT AS n_obs
FROM star GROUP BY cd_produto, ds_produto, no_cidade
