SELECT ds_razao_social, n_products,
       row_number() OVER (ORDER BY n_products DESC, ds_razao_social)::INT AS position
FROM (SELECT ds_razao_social, count(DISTINCT cd_produto)::BIGINT AS n_products FROM star GROUP BY ds_razao_social) g
