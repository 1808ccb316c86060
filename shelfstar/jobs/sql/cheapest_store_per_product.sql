, pairs AS (
    SELECT cd_produto, cd_estabelecimento,
           sum(vl_preco_pesquisado)::DOUBLE / count(vl_preco_pesquisado) AS avg_price
    FROM star GROUP BY cd_produto, cd_estabelecimento HAVING count(vl_preco_pesquisado) > 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cd_produto ORDER BY avg_price, cd_estabelecimento) AS rn,
           count(*) OVER (PARTITION BY cd_produto) AS n_stores
    FROM pairs
)
SELECT r.cd_produto, (SELECT min(ds_produto) FROM d_produto p WHERE p.cd_produto = r.cd_produto) AS ds_produto,
       r.cd_estabelecimento,
       (SELECT min(ds_rede) FROM star s WHERE s.cd_estabelecimento = r.cd_estabelecimento) AS ds_rede,
       r.avg_price, r.n_stores::BIGINT AS n_stores
FROM ranked r WHERE rn = 1
