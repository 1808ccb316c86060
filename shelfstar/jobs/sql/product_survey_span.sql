SELECT cd_produto, min(dt_pesquisa) AS first_date, max(dt_pesquisa) AS last_date,
       count(DISTINCT dt_pesquisa)::BIGINT AS n_days, count(DISTINCT cd_estabelecimento)::BIGINT AS n_stores,
       count(*)::BIGINT AS n_obs
FROM star GROUP BY cd_produto
