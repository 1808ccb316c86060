, days AS (
    SELECT cd_rede, cd_filial, cd_produto, dt_pesquisa, min(vl_preco_pesquisado) AS price
    FROM star WHERE vl_preco_pesquisado IS NOT NULL AND sk_produto > 0 GROUP BY ALL),
starts AS (
    SELECT *, coalesce(lag(price) OVER own <> price, true) AS starts FROM days WINDOW own AS (PARTITION BY cd_rede, cd_filial, cd_produto ORDER BY dt_pesquisa))
SELECT cd_rede, cd_filial, cd_produto, dt_pesquisa AS valid_from,
       (lead(dt_pesquisa) OVER (PARTITION BY cd_rede, cd_filial, cd_produto ORDER BY dt_pesquisa) - 1)::DATE AS valid_to, price AS vl_preco_pesquisado,
       (SELECT count(*) FROM days d WHERE d.cd_rede = s.cd_rede AND d.cd_filial = s.cd_filial AND d.cd_produto = s.cd_produto AND d.dt_pesquisa >= s.dt_pesquisa
            AND d.dt_pesquisa < coalesce((SELECT min(n.dt_pesquisa) FROM starts n WHERE n.starts AND n.cd_rede = s.cd_rede AND n.cd_filial = s.cd_filial
                                          AND n.cd_produto = s.cd_produto AND n.dt_pesquisa > s.dt_pesquisa), DATE '9999-01-01'))::BIGINT AS n_dates
FROM starts s WHERE starts
