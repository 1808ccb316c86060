, c AS (
    SELECT cd_produto, ds_rede, sum(vl_preco_pesquisado)::DOUBLE / count(vl_preco_pesquisado) AS avg_price
    FROM star WHERE vl_preco_pesquisado IS NOT NULL GROUP BY cd_produto, ds_rede
), r AS (
    SELECT *, row_number() OVER (PARTITION BY cd_produto ORDER BY avg_price, ds_rede) AS lo,
              row_number() OVER (PARTITION BY cd_produto ORDER BY avg_price DESC, ds_rede) AS hi,
              count(*) OVER (PARTITION BY cd_produto) AS n_chains
    FROM c
)
SELECT a.cd_produto, a.n_chains::BIGINT AS n_chains, a.ds_rede AS min_chain, a.avg_price AS min_avg,
       b.ds_rede AS max_chain, b.avg_price AS max_avg, b.avg_price - a.avg_price AS spread
FROM r a JOIN r b ON a.cd_produto = b.cd_produto AND a.lo = 1 AND b.hi = 1
