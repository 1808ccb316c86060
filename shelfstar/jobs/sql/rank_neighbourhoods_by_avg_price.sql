SELECT cd_bairro, ds_bairro, avg_price, n_obs,
       row_number() OVER (ORDER BY avg_price, cd_bairro, ds_bairro)::INT AS position
FROM (SELECT cd_bairro, ds_bairro, sum(vl_preco_pesquisado)::DOUBLE / count(vl_preco_pesquisado) AS avg_price,
             count(*)::BIGINT AS n_obs
      FROM star GROUP BY cd_bairro, ds_bairro) g
WHERE avg_price IS NOT NULL
