SELECT ds_rede, cd_bairro, ds_bairro, count(DISTINCT cd_estabelecimento)::BIGINT AS n_stores,
       count(*)::BIGINT AS n_obs
FROM star GROUP BY ds_rede, cd_bairro, ds_bairro
