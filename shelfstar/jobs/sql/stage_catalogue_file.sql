SELECT src_line::BIGINT AS src_line, nullif(CODIGO_PRODUTO, '') AS CODIGO_PRODUTO,
       nullif(PRODUTO_DESCRICAO, '') AS PRODUTO_DESCRICAO, nullif(CATEGORIA_PRODUTO, '') AS CATEGORIA_PRODUTO,
       nullif(TIPO_EMBALAGEM_PRODUTO_SIGLA, '') AS TIPO_EMBALAGEM_PRODUTO_SIGLA, nullif(UNIDADE, '') AS UNIDADE
FROM catalogue_raw
