SELECT dt_pesquisa, count(*)::BIGINT AS n_obs FROM fact WHERE sk_data = -3 GROUP BY dt_pesquisa
