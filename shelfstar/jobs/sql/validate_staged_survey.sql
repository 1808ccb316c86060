, checks AS (
    SELECT
      count(*) FILTER (WHERE DATA_PESQUISA IS NULL) AS a1,
      count(*) FILTER (WHERE CODIGO_PRODUTO IS NULL) AS a2,
      count(*) FILTER (WHERE CODIGO_BAIRRO IS NULL) AS a3,
      count(*) FILTER (WHERE CODIGO_ESTABELECIMENTO IS NULL) AS a4,
      count(*) FILTER (WHERE CODIGO_ESTABELECIMENTO_FILIAL IS NULL) AS a5,
      count(*) FILTER (WHERE NUMERO_ENDERECO_ESTABELECIMENTO IS NULL) AS a6,
      count(*) FILTER (WHERE CODIGO_TIPO_EMBALAGEM_PRODUTO IS NULL) AS a7,
      count(*) FILTER (WHERE CODIGO_TIPO_UNIDADE_MEDIDA_PRODUTO IS NULL) AS a8,
      count(*) FILTER (WHERE NOT regexp_full_match(CODIGO_PRODUTO, '-?[0-9]+(\.0)?')) AS b2,
      count(*) FILTER (WHERE NOT regexp_full_match(CODIGO_BAIRRO, '-?[0-9]+(\.0)?')) AS b3,
      count(*) FILTER (WHERE NOT regexp_full_match(CODIGO_ESTABELECIMENTO, '-?[0-9]+(\.0)?')) AS b4,
      count(*) FILTER (WHERE NOT regexp_full_match(CODIGO_ESTABELECIMENTO_FILIAL, '-?[0-9]+(\.0)?')) AS b5,
      count(*) FILTER (WHERE NOT regexp_full_match(NUMERO_ENDERECO_ESTABELECIMENTO, '-?[0-9]+(\.0)?')) AS b6,
      count(*) FILTER (WHERE NOT regexp_full_match(CODIGO_TIPO_EMBALAGEM_PRODUTO, '-?[0-9]+(\.0)?')) AS b7,
      count(*) FILTER (WHERE NOT regexp_full_match(CODIGO_TIPO_UNIDADE_MEDIDA_PRODUTO, '-?[0-9]+(\.0)?')) AS b8,
      count(*) FILTER (WHERE DATA_PESQUISA IS NOT NULL AND NOT (regexp_full_match(DATA_PESQUISA, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                        AND try_strptime(DATA_PESQUISA, '%d/%m/%Y') IS NOT NULL)) AS c1,
      count(*) FILTER (WHERE NOT regexp_full_match(PRECO_PESQUISADO, '[0-9]+(,[0-9]{1,2})?')) AS d1
    FROM survey_raw
)
SELECT column_name, rule, violations::BIGINT AS violations FROM (
    SELECT 'DATA_PESQUISA' AS column_name, 'not_null' AS rule, a1 AS violations FROM checks
    UNION ALL SELECT 'CODIGO_PRODUTO', 'not_null', a2 FROM checks
    UNION ALL SELECT 'CODIGO_BAIRRO', 'not_null', a3 FROM checks
    UNION ALL SELECT 'CODIGO_ESTABELECIMENTO', 'not_null', a4 FROM checks
    UNION ALL SELECT 'CODIGO_ESTABELECIMENTO_FILIAL', 'not_null', a5 FROM checks
    UNION ALL SELECT 'NUMERO_ENDERECO_ESTABELECIMENTO', 'not_null', a6 FROM checks
    UNION ALL SELECT 'CODIGO_TIPO_EMBALAGEM_PRODUTO', 'not_null', a7 FROM checks
    UNION ALL SELECT 'CODIGO_TIPO_UNIDADE_MEDIDA_PRODUTO', 'not_null', a8 FROM checks
    UNION ALL SELECT 'CODIGO_PRODUTO', 'integer', b2 FROM checks
    UNION ALL SELECT 'CODIGO_BAIRRO', 'integer', b3 FROM checks
    UNION ALL SELECT 'CODIGO_ESTABELECIMENTO', 'integer', b4 FROM checks
    UNION ALL SELECT 'CODIGO_ESTABELECIMENTO_FILIAL', 'integer', b5 FROM checks
    UNION ALL SELECT 'NUMERO_ENDERECO_ESTABELECIMENTO', 'integer', b6 FROM checks
    UNION ALL SELECT 'CODIGO_TIPO_EMBALAGEM_PRODUTO', 'integer', b7 FROM checks
    UNION ALL SELECT 'CODIGO_TIPO_UNIDADE_MEDIDA_PRODUTO', 'integer', b8 FROM checks
    UNION ALL SELECT 'DATA_PESQUISA', 'date', c1 FROM checks
    UNION ALL SELECT 'PRECO_PESQUISADO', 'price', d1 FROM checks
) u
