SELECT cd_produto, count(*)::BIGINT AS n_lines, min(src_line)::BIGINT AS kept_line,
       arg_min(ds_produto, src_line) AS kept_description, arg_min(ds_categoria, src_line) AS kept_category,
       count(DISTINCT ds_produto)::BIGINT AS n_descriptions, count(DISTINCT ds_categoria)::BIGINT AS n_categories
FROM catalogue_typed GROUP BY cd_produto HAVING count(*) >= 2
