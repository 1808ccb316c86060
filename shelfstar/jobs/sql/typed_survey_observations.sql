SELECT src_file, src_line, dt_pesquisa, vl_preco_pesquisado, cd_produto, cd_bairro, ds_bairro,
       no_cidade, cd_rede, cd_filial, cd_embalagem, cd_unidade_medida
FROM typed
