SELECT ds_produto, cd_bairro, ds_bairro, price,
       row_number() OVER (ORDER BY price ASC NULLS LAST, ds_produto, cd_bairro, ds_bairro)::INT AS position
FROM (SELECT ds_produto, cd_bairro, ds_bairro, max(vl_preco_pesquisado) AS price
      FROM star GROUP BY ds_produto, cd_bairro, ds_bairro) g
