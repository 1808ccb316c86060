SELECT sk_data, sk_produto, sk_bairro, sk_estabelecimento, sk_unidade_medida, sk_embalagem, dt_pesquisa, vl_preco_pesquisado FROM r_fact
