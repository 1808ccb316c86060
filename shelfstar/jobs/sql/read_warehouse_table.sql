SELECT DISTINCT cd_rede AS codigo_rede, ds_rede AS nome_rede, ds_razao_social AS empresa
FROM d_estabelecimento WHERE sk_estabelecimento > 0
