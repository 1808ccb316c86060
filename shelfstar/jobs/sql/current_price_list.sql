, priced AS (
    SELECT *, row_number() OVER (PARTITION BY cd_rede, cd_filial, cd_produto ORDER BY dt_pesquisa DESC, vl_preco_pesquisado) AS place
    FROM star WHERE vl_preco_pesquisado IS NOT NULL AND sk_produto > 0)
SELECT cd_rede, cd_filial, cd_produto, ds_produto, ds_rede, dt_pesquisa, vl_preco_pesquisado,
       ((SELECT max(dt_pesquisa) FROM star) - dt_pesquisa)::INT AS days_old
FROM priced WHERE place = 1
