SELECT ds_produto, ds_rede, price,
       row_number() OVER (ORDER BY price ASC NULLS LAST, ds_produto, ds_rede)::INT AS position
FROM (SELECT ds_produto, ds_rede, max(vl_preco_pesquisado) AS price FROM star GROUP BY ds_produto, ds_rede) g
