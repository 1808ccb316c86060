SELECT dt_pesquisa, cd_produto, cd_estabelecimento, vl_preco_pesquisado,
       CASE WHEN vl_preco_pesquisado IS NOT NULL THEN ds_rede ELSE '' END AS label
FROM star
