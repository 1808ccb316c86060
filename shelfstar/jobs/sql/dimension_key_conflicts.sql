SELECT 'd_bairro' AS dimension, cd_bairro::VARCHAR AS natural_key, count(*)::BIGINT AS n_members,
       min(sk_bairro)::BIGINT AS kept_sk
FROM d_bairro WHERE sk_bairro > 0 GROUP BY cd_bairro HAVING count(*) > 1
UNION ALL
SELECT 'd_embalagem', cd_embalagem::VARCHAR, count(*), min(sk_embalagem)
FROM d_embalagem WHERE sk_embalagem > 0 GROUP BY cd_embalagem HAVING count(*) > 1
UNION ALL
SELECT 'd_unidade_medida', cd_unidade_medida::VARCHAR, count(*), min(sk_unidade_medida)
FROM d_unidade_medida WHERE sk_unidade_medida > 0 GROUP BY cd_unidade_medida HAVING count(*) > 1
UNION ALL
SELECT 'd_estabelecimento', min(cd_rede || '/' || cd_filial), count(*), min(sk_estabelecimento)
FROM d_estabelecimento WHERE sk_estabelecimento > 0 GROUP BY cd_rede::BIGINT, cd_filial::BIGINT
HAVING count(*) > 1
