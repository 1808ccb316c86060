SELECT ds_embalagem, ds_embalagem_sigla, count(DISTINCT cd_produto)::BIGINT AS n_products
FROM star GROUP BY ds_embalagem, ds_embalagem_sigla
