SELECT sk_bairro, cd_bairro, ds_bairro, no_cidade FROM r_bairro
