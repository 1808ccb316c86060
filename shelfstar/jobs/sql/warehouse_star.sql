-- The warehouse built from empty in one statement: typed survey lines, the
-- six dimensions with their gap-free keys and sentinels, the fact (every
-- line, since an empty fact's watermark is 1900-01-01) and the star.
-- Reads the raw tables survey_raw and catalogue_raw.  Query bodies follow
-- this prefix and may add CTEs after a leading comma.
WITH typed AS (
    SELECT src_file, src_line::BIGINT AS src_line,
           strptime(DATA_PESQUISA, '%d/%m/%Y')::DATE AS dt_pesquisa,
           replace(PRECO_PESQUISADO, ',', '.')::DECIMAL(12,2) AS vl_preco_pesquisado,
           regexp_replace(CODIGO_PRODUTO, '\.0$', '')::BIGINT AS cd_produto,
           regexp_replace(CODIGO_BAIRRO, '\.0$', '')::BIGINT AS cd_bairro,
           replace(coalesce(DESCRICAO_BAIRRO, 'Não informado'), '      ', ' ') AS ds_bairro,
           coalesce(CIDADE_ESTABELECIMENTO, 'CURITIBA') AS no_cidade,
           regexp_replace(CODIGO_ESTABELECIMENTO, '\.0$', '')::BIGINT AS cd_rede,
           regexp_replace(CODIGO_ESTABELECIMENTO_FILIAL, '\.0$', '')::BIGINT AS cd_filial,
           regexp_replace(CODIGO_TIPO_EMBALAGEM_PRODUTO, '\.0$', '')::BIGINT AS cd_embalagem,
           regexp_replace(CODIGO_TIPO_UNIDADE_MEDIDA_PRODUTO, '\.0$', '')::BIGINT AS cd_unidade_medida,
           TIPO_EMBALAGEM_PRODUTO_DESCRICAO AS ds_embalagem,
           TIPO_EMBALAGEM_PRODUTO_SIGLA AS ds_embalagem_sigla,
           TIPO_UNIDADE_MEDIDA_PRODUTO_DESCRICAO AS ds_unidade_medida,
           TIPO_UNIDADE_MEDIDA_PRODUTO_SIGLA AS ds_unidade_medida_sigla,
           ENDERECO_ESTABELECIMENTO AS ds_endereco,
           regexp_replace(NUMERO_ENDERECO_ESTABELECIMENTO, '\.0$', '')::BIGINT::VARCHAR AS nu_endereco,
           COMPLEMENTO_ENDERECO_ESTABELECIMENTO AS ds_complemento_endereco,
           regexp_replace(TELEFONE_ESTABELECIMENTO, '\.0$', '') AS nu_telefone,
           ESTABELECIMENTO_REDE AS ds_rede,
           ESTABELECIMENTO_RAZAO_SOCIAL AS ds_razao_social
    FROM survey_raw
),
cal AS (
    SELECT d::DATE AS dt_referencia
    FROM range(DATE '2019-01-01', DATE '2020-01-01', INTERVAL 1 DAY) t(d)
),
d_data AS (
    SELECT row_number() OVER (ORDER BY dt_referencia)::BIGINT AS sk_data, dt_referencia,
           year(dt_referencia)::INT AS dt_ano, quarter(dt_referencia)::INT AS dt_trimestre,
           month(dt_referencia)::INT AS dt_mes, day(dt_referencia)::INT AS dt_dia,
           dayofyear(dt_referencia)::INT AS nu_dia_do_ano,
           CASE WHEN dayofyear(dt_referencia) BETWEEN 80 AND 171 THEN 'Outono'
                WHEN dayofyear(dt_referencia) BETWEEN 172 AND 263 THEN 'Inverno'
                WHEN dayofyear(dt_referencia) BETWEEN 264 AND 354 THEN 'Primavera'
                ELSE 'Verão' END AS ds_estacao,
           weekofyear(dt_referencia)::INT AS nu_semana,
           (isodow(dt_referencia) - 1)::INT AS nu_dia_da_semana,
           ['Segunda-Feira', 'Terça-Feira', 'Quarta-Feira', 'Quinta-Feira', 'Sexta-Feira',
            'Sábado', 'Domingo'][isodow(dt_referencia)] AS ds_dia_da_semana
    FROM cal
    UNION ALL
    SELECT k::BIGINT, DATE '1900-01-01', k::INT, k::INT, k::INT, k::INT, k::INT, label, k::INT, k::INT, label
    FROM (VALUES (-1, 'Não informado'), (-2, 'Não aplicável'), (-3, 'Desconhecido')) s(k, label)
),
sentinels AS (
    SELECT * FROM (VALUES (-1, 'Não informado'), (-2, 'Não aplicável'), (-3, 'Desconhecido')) s(k, label)
),
d_bairro AS (
    SELECT row_number() OVER (ORDER BY cd_bairro, ds_bairro NULLS FIRST, no_cidade NULLS FIRST)::BIGINT
               AS sk_bairro, cd_bairro, ds_bairro, no_cidade
    FROM (SELECT DISTINCT cd_bairro, ds_bairro, no_cidade FROM typed) m
    UNION ALL
    SELECT k, k, label, label FROM sentinels
),
d_embalagem AS (
    SELECT row_number() OVER (ORDER BY cd_embalagem, ds_embalagem NULLS FIRST,
                              ds_embalagem_sigla NULLS FIRST)::BIGINT AS sk_embalagem,
           cd_embalagem, ds_embalagem, ds_embalagem_sigla
    FROM (SELECT DISTINCT cd_embalagem, ds_embalagem, ds_embalagem_sigla FROM typed) m
    UNION ALL
    SELECT k, k, label, label FROM sentinels
),
d_unidade_medida AS (
    SELECT row_number() OVER (ORDER BY cd_unidade_medida, ds_unidade_medida NULLS FIRST,
                              ds_unidade_medida_sigla NULLS FIRST)::BIGINT AS sk_unidade_medida,
           cd_unidade_medida, ds_unidade_medida, ds_unidade_medida_sigla
    FROM (SELECT DISTINCT cd_unidade_medida, ds_unidade_medida, ds_unidade_medida_sigla FROM typed) m
    UNION ALL
    SELECT k, k, label, label FROM sentinels
),
store_rows AS (
    SELECT DISTINCT
           CASE WHEN length(cd_rede::VARCHAR) >= 2 THEN cd_rede::VARCHAR ELSE lpad(cd_rede::VARCHAR, 2, '0') END
               AS cd_rede,
           CASE WHEN length(cd_filial::VARCHAR) >= 4 THEN cd_filial::VARCHAR ELSE lpad(cd_filial::VARCHAR, 4, '0') END
               AS cd_filial,
           ds_endereco, nu_endereco, ds_complemento_endereco, nu_telefone, ds_rede, ds_razao_social
    FROM typed
),
d_estabelecimento AS (
    SELECT row_number() OVER (ORDER BY cd_rede::BIGINT, cd_filial::BIGINT, ds_endereco NULLS FIRST,
                              nu_endereco NULLS FIRST, ds_complemento_endereco NULLS FIRST,
                              nu_telefone NULLS FIRST, ds_rede NULLS FIRST,
                              ds_razao_social NULLS FIRST)::BIGINT AS sk_estabelecimento,
           cd_rede || cd_filial AS cd_estabelecimento, cd_rede, cd_filial, ds_endereco, nu_endereco,
           ds_complemento_endereco, nu_telefone, ds_rede, ds_razao_social
    FROM store_rows
    UNION ALL
    SELECT k, k::VARCHAR, k::VARCHAR, k::VARCHAR, label, k::VARCHAR, label, label, label, label FROM sentinels
),
catalogue_typed AS (
    SELECT src_line::BIGINT AS src_line,
           regexp_replace(CODIGO_PRODUTO, '\.0$', '')::BIGINT AS cd_produto,
           PRODUTO_DESCRICAO AS ds_produto, CATEGORIA_PRODUTO AS ds_categoria,
           left(regexp_replace(UNIDADE, '^\s+|\s+$', '', 'g'),
                length(regexp_replace(UNIDADE, '^\s+|\s+$', '', 'g')) - 2)::DOUBLE AS qtd_medida
    FROM catalogue_raw
),
d_produto AS (
    SELECT row_number() OVER (ORDER BY cd_produto)::BIGINT AS sk_produto, cd_produto, ds_produto,
           ds_categoria, qtd_medida
    FROM (SELECT *, row_number() OVER (PARTITION BY cd_produto ORDER BY src_line) AS rn
          FROM catalogue_typed) c
    WHERE rn = 1
    UNION ALL
    SELECT k, k, label, label, k::DOUBLE FROM sentinels
),
fact AS (
    SELECT coalesce(dd.sk_data, -3)::BIGINT AS sk_data,
           coalesce(dp.sk_produto, -3)::BIGINT AS sk_produto,
           coalesce(db.sk_bairro, -3)::BIGINT AS sk_bairro,
           coalesce(de.sk_estabelecimento, -3)::BIGINT AS sk_estabelecimento,
           coalesce(du.sk_unidade_medida, -3)::BIGINT AS sk_unidade_medida,
           coalesce(dm.sk_embalagem, -3)::BIGINT AS sk_embalagem,
           t.dt_pesquisa, t.vl_preco_pesquisado
    FROM typed t
    LEFT JOIN d_data dd ON dd.dt_referencia = t.dt_pesquisa
    LEFT JOIN d_produto dp ON dp.cd_produto = t.cd_produto
    LEFT JOIN (SELECT cd_bairro, min(sk_bairro) AS sk_bairro FROM d_bairro GROUP BY cd_bairro) db
           ON db.cd_bairro = t.cd_bairro
    LEFT JOIN (SELECT cd_rede::BIGINT AS r, cd_filial::BIGINT AS f, min(sk_estabelecimento) AS sk_estabelecimento
               FROM d_estabelecimento GROUP BY 1, 2) de ON de.r = t.cd_rede AND de.f = t.cd_filial
    LEFT JOIN (SELECT cd_unidade_medida, min(sk_unidade_medida) AS sk_unidade_medida
               FROM d_unidade_medida GROUP BY 1) du ON du.cd_unidade_medida = t.cd_unidade_medida
    LEFT JOIN (SELECT cd_embalagem, min(sk_embalagem) AS sk_embalagem FROM d_embalagem GROUP BY 1) dm
           ON dm.cd_embalagem = t.cd_embalagem
),
star AS (
    SELECT f.*, d.dt_referencia, d.dt_ano, d.dt_trimestre, d.dt_mes, d.dt_dia, d.nu_dia_do_ano, d.ds_estacao,
           d.nu_semana, d.nu_dia_da_semana, d.ds_dia_da_semana,
           b.cd_bairro, b.ds_bairro, b.no_cidade,
           m.cd_embalagem, m.ds_embalagem, m.ds_embalagem_sigla,
           e.cd_estabelecimento, e.cd_rede, e.cd_filial, e.ds_endereco, e.nu_endereco,
           e.ds_complemento_endereco, e.nu_telefone, e.ds_rede, e.ds_razao_social,
           p.cd_produto, p.ds_produto, p.ds_categoria, p.qtd_medida,
           u.cd_unidade_medida, u.ds_unidade_medida, u.ds_unidade_medida_sigla
    FROM fact f
    JOIN d_data d ON d.sk_data = f.sk_data
    JOIN d_bairro b ON b.sk_bairro = f.sk_bairro
    JOIN d_embalagem m ON m.sk_embalagem = f.sk_embalagem
    JOIN d_estabelecimento e ON e.sk_estabelecimento = f.sk_estabelecimento
    JOIN d_produto p ON p.sk_produto = f.sk_produto
    JOIN d_unidade_medida u ON u.sk_unidade_medida = f.sk_unidade_medida
)
