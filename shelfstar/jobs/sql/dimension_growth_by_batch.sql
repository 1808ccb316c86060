SELECT batch AS batch_label, 'd_bairro' AS dimension, count(*)::BIGINT AS n_members,
       min(sk_bairro)::BIGINT AS first_key, max(sk_bairro)::BIGINT AS last_key
FROM r_bairro WHERE sk_bairro > 0 GROUP BY batch
UNION ALL
SELECT batch, 'd_embalagem', count(*), min(sk_embalagem), max(sk_embalagem)
FROM r_embalagem WHERE sk_embalagem > 0 GROUP BY batch
UNION ALL
SELECT batch, 'd_unidade_medida', count(*), min(sk_unidade_medida), max(sk_unidade_medida)
FROM r_unidade WHERE sk_unidade_medida > 0 GROUP BY batch
UNION ALL
SELECT batch, 'd_estabelecimento', count(*), min(sk_estabelecimento), max(sk_estabelecimento)
FROM r_estabelecimento WHERE sk_estabelecimento > 0 GROUP BY batch
UNION ALL
SELECT (SELECT min(batch) FROM batched), 'd_data', count(*), min(sk_data), max(sk_data)
FROM d_data WHERE sk_data > 0
UNION ALL
SELECT (SELECT min(batch) FROM batched), 'd_produto', count(*), min(sk_produto), max(sk_produto)
FROM d_produto WHERE sk_produto > 0
