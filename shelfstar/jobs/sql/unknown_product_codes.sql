SELECT t.cd_produto, count(*)::BIGINT AS n_obs, min(t.dt_pesquisa) AS first_date, max(t.dt_pesquisa) AS last_date,
       count(DISTINCT (t.cd_rede, t.cd_filial))::BIGINT AS n_stores
FROM typed t
WHERE t.cd_produto NOT IN (SELECT cd_produto FROM catalogue_typed)
GROUP BY t.cd_produto
