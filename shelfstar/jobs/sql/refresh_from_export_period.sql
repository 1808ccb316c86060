SELECT 'd_data' AS table_name, count(*)::BIGINT AS row_count FROM d_data
UNION ALL SELECT 'd_bairro', count(*) FROM d_bairro
UNION ALL SELECT 'd_embalagem', count(*) FROM d_embalagem
UNION ALL SELECT 'd_estabelecimento', count(*) FROM d_estabelecimento
UNION ALL SELECT 'd_produto', count(*) FROM d_produto
UNION ALL SELECT 'd_unidade_medida', count(*) FROM d_unidade_medida
UNION ALL SELECT 'f_pesquisa', count(*) FROM fact
