SELECT cd_produto, ds_produto, count(vl_preco_pesquisado)::BIGINT AS n_priced,
       count(*) FILTER (WHERE vl_preco_pesquisado IS NULL)::BIGINT AS n_null,
       min(vl_preco_pesquisado) AS min_price, max(vl_preco_pesquisado) AS max_price,
       sum(vl_preco_pesquisado)::DOUBLE / count(vl_preco_pesquisado) AS avg_price,
       CASE WHEN count(vl_preco_pesquisado) >= 2 THEN
           sqrt(((count(vl_preco_pesquisado)::HUGEINT * sum((vl_preco_pesquisado * 100)::HUGEINT * (vl_preco_pesquisado * 100)::HUGEINT)
                  - sum((vl_preco_pesquisado * 100)::HUGEINT) * sum((vl_preco_pesquisado * 100)::HUGEINT))::DOUBLE)
                / (count(vl_preco_pesquisado)::DOUBLE * (count(vl_preco_pesquisado) - 1)::DOUBLE)) / 100.0
       END AS stddev_price
FROM star GROUP BY cd_produto, ds_produto
