, one_copy AS (
    SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY src_file, src_line) = 1
)
SELECT (dt_pesquisa - (isodow(dt_pesquisa) - 1)::INT)::DATE AS week_start, no_cidade, count(*)::BIGINT AS n_obs,
       count(DISTINCT (cd_rede, cd_filial))::BIGINT AS n_stores, count(DISTINCT cd_produto)::BIGINT AS n_products,
       count(DISTINCT cd_bairro)::BIGINT AS n_neighbourhoods
FROM one_copy GROUP BY 1, 2
