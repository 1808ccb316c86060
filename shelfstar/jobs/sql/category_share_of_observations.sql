SELECT ds_categoria, count(*)::BIGINT AS n_obs,
       count(*)::DOUBLE / (SELECT count(*) FROM star)::DOUBLE AS share
FROM star GROUP BY ds_categoria
