SELECT table_name, rule, column_name, violations::BIGINT AS violations FROM (
    SELECT 'd_data' AS table_name, 'not_null' AS rule, 'sk_data' AS column_name, count(*) FILTER (WHERE sk_data IS NULL) AS violations FROM d_data
    UNION ALL SELECT 'd_data' AS table_name, 'not_null' AS rule, 'dt_referencia' AS column_name, count(*) FILTER (WHERE dt_referencia IS NULL) AS violations FROM d_data
    UNION ALL SELECT 'd_data' AS table_name, 'not_null' AS rule, 'dt_ano' AS column_name, count(*) FILTER (WHERE dt_ano IS NULL) AS violations FROM d_data
    UNION ALL SELECT 'd_data' AS table_name, 'not_null' AS rule, 'dt_trimestre' AS column_name, count(*) FILTER (WHERE dt_trimestre IS NULL) AS violations FROM d_data
    UNION ALL SELECT 'd_data' AS table_name, 'not_null' AS rule, 'dt_mes' AS column_name, count(*) FILTER (WHERE dt_mes IS NULL) AS violations FROM d_data
    UNION ALL SELECT 'd_data' AS table_name, 'not_null' AS rule, 'dt_dia' AS column_name, count(*) FILTER (WHERE dt_dia IS NULL) AS violations FROM d_data
    UNION ALL SELECT 'd_data' AS table_name, 'not_null' AS rule, 'nu_dia_do_ano' AS column_name, count(*) FILTER (WHERE nu_dia_do_ano IS NULL) AS violations FROM d_data
    UNION ALL SELECT 'd_data' AS table_name, 'not_null' AS rule, 'ds_estacao' AS column_name, count(*) FILTER (WHERE ds_estacao IS NULL) AS violations FROM d_data
    UNION ALL SELECT 'd_data' AS table_name, 'not_null' AS rule, 'nu_semana' AS column_name, count(*) FILTER (WHERE nu_semana IS NULL) AS violations FROM d_data
    UNION ALL SELECT 'd_data' AS table_name, 'not_null' AS rule, 'nu_dia_da_semana' AS column_name, count(*) FILTER (WHERE nu_dia_da_semana IS NULL) AS violations FROM d_data
    UNION ALL SELECT 'd_data' AS table_name, 'not_null' AS rule, 'ds_dia_da_semana' AS column_name, count(*) FILTER (WHERE ds_dia_da_semana IS NULL) AS violations FROM d_data
    UNION ALL SELECT 'd_data', 'primary_key', 'sk_data', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM d_data GROUP BY sk_data HAVING count(*) > 1) d
    UNION ALL SELECT 'd_data', 'natural_key_conflict', 'dt_referencia', count(*) FROM (SELECT 1 FROM d_data GROUP BY dt_referencia HAVING count(*) > 1) d
    UNION ALL SELECT 'd_bairro' AS table_name, 'not_null' AS rule, 'sk_bairro' AS column_name, count(*) FILTER (WHERE sk_bairro IS NULL) AS violations FROM d_bairro
    UNION ALL SELECT 'd_bairro' AS table_name, 'not_null' AS rule, 'cd_bairro' AS column_name, count(*) FILTER (WHERE cd_bairro IS NULL) AS violations FROM d_bairro
    UNION ALL SELECT 'd_bairro' AS table_name, 'not_null' AS rule, 'ds_bairro' AS column_name, count(*) FILTER (WHERE ds_bairro IS NULL) AS violations FROM d_bairro
    UNION ALL SELECT 'd_bairro' AS table_name, 'not_null' AS rule, 'no_cidade' AS column_name, count(*) FILTER (WHERE no_cidade IS NULL) AS violations FROM d_bairro
    UNION ALL SELECT 'd_bairro', 'max_length', 'ds_bairro', count(*) FILTER (WHERE length(ds_bairro) > 20) FROM d_bairro
    UNION ALL SELECT 'd_bairro', 'max_length', 'no_cidade', count(*) FILTER (WHERE length(no_cidade) > 30) FROM d_bairro
    UNION ALL SELECT 'd_bairro', 'primary_key', 'sk_bairro', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM d_bairro GROUP BY sk_bairro HAVING count(*) > 1) d
    UNION ALL SELECT 'd_bairro', 'natural_key_conflict', 'cd_bairro', count(*) FROM (SELECT 1 FROM d_bairro GROUP BY cd_bairro HAVING count(*) > 1) d
    UNION ALL SELECT 'd_embalagem' AS table_name, 'not_null' AS rule, 'sk_embalagem' AS column_name, count(*) FILTER (WHERE sk_embalagem IS NULL) AS violations FROM d_embalagem
    UNION ALL SELECT 'd_embalagem' AS table_name, 'not_null' AS rule, 'cd_embalagem' AS column_name, count(*) FILTER (WHERE cd_embalagem IS NULL) AS violations FROM d_embalagem
    UNION ALL SELECT 'd_embalagem' AS table_name, 'not_null' AS rule, 'ds_embalagem' AS column_name, count(*) FILTER (WHERE ds_embalagem IS NULL) AS violations FROM d_embalagem
    UNION ALL SELECT 'd_embalagem' AS table_name, 'not_null' AS rule, 'ds_embalagem_sigla' AS column_name, count(*) FILTER (WHERE ds_embalagem_sigla IS NULL) AS violations FROM d_embalagem
    UNION ALL SELECT 'd_embalagem', 'max_length', 'ds_embalagem', count(*) FILTER (WHERE length(ds_embalagem) > 30) FROM d_embalagem
    UNION ALL SELECT 'd_embalagem', 'max_length', 'ds_embalagem_sigla', count(*) FILTER (WHERE length(ds_embalagem_sigla) > 3) FROM d_embalagem
    UNION ALL SELECT 'd_embalagem', 'primary_key', 'sk_embalagem', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM d_embalagem GROUP BY sk_embalagem HAVING count(*) > 1) d
    UNION ALL SELECT 'd_embalagem', 'natural_key_conflict', 'cd_embalagem', count(*) FROM (SELECT 1 FROM d_embalagem GROUP BY cd_embalagem HAVING count(*) > 1) d
    UNION ALL SELECT 'd_estabelecimento' AS table_name, 'not_null' AS rule, 'sk_estabelecimento' AS column_name, count(*) FILTER (WHERE sk_estabelecimento IS NULL) AS violations FROM d_estabelecimento
    UNION ALL SELECT 'd_estabelecimento' AS table_name, 'not_null' AS rule, 'cd_estabelecimento' AS column_name, count(*) FILTER (WHERE cd_estabelecimento IS NULL) AS violations FROM d_estabelecimento
    UNION ALL SELECT 'd_estabelecimento' AS table_name, 'not_null' AS rule, 'cd_rede' AS column_name, count(*) FILTER (WHERE cd_rede IS NULL) AS violations FROM d_estabelecimento
    UNION ALL SELECT 'd_estabelecimento' AS table_name, 'not_null' AS rule, 'cd_filial' AS column_name, count(*) FILTER (WHERE cd_filial IS NULL) AS violations FROM d_estabelecimento
    UNION ALL SELECT 'd_estabelecimento' AS table_name, 'not_null' AS rule, 'ds_endereco' AS column_name, count(*) FILTER (WHERE ds_endereco IS NULL) AS violations FROM d_estabelecimento
    UNION ALL SELECT 'd_estabelecimento' AS table_name, 'not_null' AS rule, 'nu_endereco' AS column_name, count(*) FILTER (WHERE nu_endereco IS NULL) AS violations FROM d_estabelecimento
    UNION ALL SELECT 'd_estabelecimento' AS table_name, 'not_null' AS rule, 'ds_complemento_endereco' AS column_name, count(*) FILTER (WHERE ds_complemento_endereco IS NULL) AS violations FROM d_estabelecimento
    UNION ALL SELECT 'd_estabelecimento' AS table_name, 'not_null' AS rule, 'nu_telefone' AS column_name, count(*) FILTER (WHERE nu_telefone IS NULL) AS violations FROM d_estabelecimento
    UNION ALL SELECT 'd_estabelecimento' AS table_name, 'not_null' AS rule, 'ds_rede' AS column_name, count(*) FILTER (WHERE ds_rede IS NULL) AS violations FROM d_estabelecimento
    UNION ALL SELECT 'd_estabelecimento' AS table_name, 'not_null' AS rule, 'ds_razao_social' AS column_name, count(*) FILTER (WHERE ds_razao_social IS NULL) AS violations FROM d_estabelecimento
    UNION ALL SELECT 'd_estabelecimento', 'max_length', 'ds_endereco', count(*) FILTER (WHERE length(ds_endereco) > 40) FROM d_estabelecimento
    UNION ALL SELECT 'd_estabelecimento', 'max_length', 'ds_complemento_endereco', count(*) FILTER (WHERE length(ds_complemento_endereco) > 200) FROM d_estabelecimento
    UNION ALL SELECT 'd_estabelecimento', 'max_length', 'nu_endereco', count(*) FILTER (WHERE length(nu_endereco) > 5) FROM d_estabelecimento
    UNION ALL SELECT 'd_estabelecimento', 'max_length', 'nu_telefone', count(*) FILTER (WHERE length(nu_telefone) > 15) FROM d_estabelecimento
    UNION ALL SELECT 'd_estabelecimento', 'max_length', 'ds_rede', count(*) FILTER (WHERE length(ds_rede) > 15) FROM d_estabelecimento
    UNION ALL SELECT 'd_estabelecimento', 'max_length', 'ds_razao_social', count(*) FILTER (WHERE length(ds_razao_social) > 50) FROM d_estabelecimento
    UNION ALL SELECT 'd_estabelecimento', 'primary_key', 'sk_estabelecimento', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM d_estabelecimento GROUP BY sk_estabelecimento HAVING count(*) > 1) d
    UNION ALL SELECT 'd_estabelecimento', 'natural_key_conflict', 'cd_rede,cd_filial', count(*) FROM (SELECT 1 FROM d_estabelecimento GROUP BY cd_rede::BIGINT, cd_filial::BIGINT HAVING count(*) > 1) d
    UNION ALL SELECT 'd_produto' AS table_name, 'not_null' AS rule, 'sk_produto' AS column_name, count(*) FILTER (WHERE sk_produto IS NULL) AS violations FROM d_produto
    UNION ALL SELECT 'd_produto' AS table_name, 'not_null' AS rule, 'cd_produto' AS column_name, count(*) FILTER (WHERE cd_produto IS NULL) AS violations FROM d_produto
    UNION ALL SELECT 'd_produto' AS table_name, 'not_null' AS rule, 'ds_produto' AS column_name, count(*) FILTER (WHERE ds_produto IS NULL) AS violations FROM d_produto
    UNION ALL SELECT 'd_produto' AS table_name, 'not_null' AS rule, 'ds_categoria' AS column_name, count(*) FILTER (WHERE ds_categoria IS NULL) AS violations FROM d_produto
    UNION ALL SELECT 'd_produto' AS table_name, 'not_null' AS rule, 'qtd_medida' AS column_name, count(*) FILTER (WHERE qtd_medida IS NULL) AS violations FROM d_produto
    UNION ALL SELECT 'd_produto', 'max_length', 'ds_produto', count(*) FILTER (WHERE length(ds_produto) > 80) FROM d_produto
    UNION ALL SELECT 'd_produto', 'max_length', 'ds_categoria', count(*) FILTER (WHERE length(ds_categoria) > 60) FROM d_produto
    UNION ALL SELECT 'd_produto', 'primary_key', 'sk_produto', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM d_produto GROUP BY sk_produto HAVING count(*) > 1) d
    UNION ALL SELECT 'd_produto', 'natural_key_conflict', 'cd_produto', count(*) FROM (SELECT 1 FROM d_produto GROUP BY cd_produto HAVING count(*) > 1) d
    UNION ALL SELECT 'd_unidade_medida' AS table_name, 'not_null' AS rule, 'sk_unidade_medida' AS column_name, count(*) FILTER (WHERE sk_unidade_medida IS NULL) AS violations FROM d_unidade_medida
    UNION ALL SELECT 'd_unidade_medida' AS table_name, 'not_null' AS rule, 'cd_unidade_medida' AS column_name, count(*) FILTER (WHERE cd_unidade_medida IS NULL) AS violations FROM d_unidade_medida
    UNION ALL SELECT 'd_unidade_medida' AS table_name, 'not_null' AS rule, 'ds_unidade_medida' AS column_name, count(*) FILTER (WHERE ds_unidade_medida IS NULL) AS violations FROM d_unidade_medida
    UNION ALL SELECT 'd_unidade_medida' AS table_name, 'not_null' AS rule, 'ds_unidade_medida_sigla' AS column_name, count(*) FILTER (WHERE ds_unidade_medida_sigla IS NULL) AS violations FROM d_unidade_medida
    UNION ALL SELECT 'd_unidade_medida', 'max_length', 'ds_unidade_medida', count(*) FILTER (WHERE length(ds_unidade_medida) > 30) FROM d_unidade_medida
    UNION ALL SELECT 'd_unidade_medida', 'max_length', 'ds_unidade_medida_sigla', count(*) FILTER (WHERE length(ds_unidade_medida_sigla) > 2) FROM d_unidade_medida
    UNION ALL SELECT 'd_unidade_medida', 'primary_key', 'sk_unidade_medida', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM d_unidade_medida GROUP BY sk_unidade_medida HAVING count(*) > 1) d
    UNION ALL SELECT 'd_unidade_medida', 'natural_key_conflict', 'cd_unidade_medida', count(*) FROM (SELECT 1 FROM d_unidade_medida GROUP BY cd_unidade_medida HAVING count(*) > 1) d
    UNION ALL SELECT 'f_pesquisa', 'foreign_key', 'sk_data', count(*) FILTER (WHERE d.sk_data IS NULL) FROM fact f LEFT JOIN (SELECT DISTINCT sk_data FROM d_data) d ON d.sk_data = f.sk_data
    UNION ALL SELECT 'f_pesquisa', 'foreign_key', 'sk_bairro', count(*) FILTER (WHERE d.sk_bairro IS NULL) FROM fact f LEFT JOIN (SELECT DISTINCT sk_bairro FROM d_bairro) d ON d.sk_bairro = f.sk_bairro
    UNION ALL SELECT 'f_pesquisa', 'foreign_key', 'sk_embalagem', count(*) FILTER (WHERE d.sk_embalagem IS NULL) FROM fact f LEFT JOIN (SELECT DISTINCT sk_embalagem FROM d_embalagem) d ON d.sk_embalagem = f.sk_embalagem
    UNION ALL SELECT 'f_pesquisa', 'foreign_key', 'sk_estabelecimento', count(*) FILTER (WHERE d.sk_estabelecimento IS NULL) FROM fact f LEFT JOIN (SELECT DISTINCT sk_estabelecimento FROM d_estabelecimento) d ON d.sk_estabelecimento = f.sk_estabelecimento
    UNION ALL SELECT 'f_pesquisa', 'foreign_key', 'sk_produto', count(*) FILTER (WHERE d.sk_produto IS NULL) FROM fact f LEFT JOIN (SELECT DISTINCT sk_produto FROM d_produto) d ON d.sk_produto = f.sk_produto
    UNION ALL SELECT 'f_pesquisa', 'foreign_key', 'sk_unidade_medida', count(*) FILTER (WHERE d.sk_unidade_medida IS NULL) FROM fact f LEFT JOIN (SELECT DISTINCT sk_unidade_medida FROM d_unidade_medida) d ON d.sk_unidade_medida = f.sk_unidade_medida
) checks
