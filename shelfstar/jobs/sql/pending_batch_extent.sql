SELECT min(dt_pesquisa) AS min_date, max(dt_pesquisa) AS max_date, count(*)::BIGINT AS n_rows
FROM typed WHERE dt_pesquisa > DATE '2019-06-30'
