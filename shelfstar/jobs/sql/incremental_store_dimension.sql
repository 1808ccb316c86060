SELECT sk_estabelecimento, cd_estabelecimento, cd_rede, cd_filial, ds_endereco, nu_endereco, ds_complemento_endereco, nu_telefone, ds_rede, ds_razao_social FROM r_estabelecimento
