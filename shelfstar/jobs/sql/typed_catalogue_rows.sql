SELECT src_line, cd_produto, ds_produto, ds_categoria, qtd_medida,
       src_line = min(src_line) OVER (PARTITION BY cd_produto) AS is_kept
FROM catalogue_typed
