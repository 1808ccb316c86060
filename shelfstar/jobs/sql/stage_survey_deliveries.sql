SELECT src_file, src_line::BIGINT AS src_line, nullif(DATA_PESQUISA, '') AS DATA_PESQUISA,
       nullif(PRECO_PESQUISADO, '') AS PRECO_PESQUISADO,
       nullif(CODIGO_PRODUTO, '') AS CODIGO_PRODUTO,
       nullif(CODIGO_BAIRRO, '') AS CODIGO_BAIRRO,
       nullif(DESCRICAO_BAIRRO, '') AS DESCRICAO_BAIRRO,
       nullif(CIDADE_ESTABELECIMENTO, '') AS CIDADE_ESTABELECIMENTO,
       nullif(CODIGO_ESTABELECIMENTO, '') AS CODIGO_ESTABELECIMENTO,
       nullif(CODIGO_ESTABELECIMENTO_FILIAL, '') AS CODIGO_ESTABELECIMENTO_FILIAL,
       nullif(ENDERECO_ESTABELECIMENTO, '') AS ENDERECO_ESTABELECIMENTO,
       nullif(NUMERO_ENDERECO_ESTABELECIMENTO, '') AS NUMERO_ENDERECO_ESTABELECIMENTO,
       nullif(COMPLEMENTO_ENDERECO_ESTABELECIMENTO, '') AS COMPLEMENTO_ENDERECO_ESTABELECIMENTO,
       nullif(TELEFONE_ESTABELECIMENTO, '') AS TELEFONE_ESTABELECIMENTO,
       nullif(ESTABELECIMENTO_REDE, '') AS ESTABELECIMENTO_REDE,
       nullif(ESTABELECIMENTO_RAZAO_SOCIAL, '') AS ESTABELECIMENTO_RAZAO_SOCIAL,
       nullif(CODIGO_TIPO_EMBALAGEM_PRODUTO, '') AS CODIGO_TIPO_EMBALAGEM_PRODUTO,
       nullif(TIPO_EMBALAGEM_PRODUTO_DESCRICAO, '') AS TIPO_EMBALAGEM_PRODUTO_DESCRICAO,
       nullif(TIPO_EMBALAGEM_PRODUTO_SIGLA, '') AS TIPO_EMBALAGEM_PRODUTO_SIGLA,
       nullif(CODIGO_TIPO_UNIDADE_MEDIDA_PRODUTO, '') AS CODIGO_TIPO_UNIDADE_MEDIDA_PRODUTO,
       nullif(TIPO_UNIDADE_MEDIDA_PRODUTO_DESCRICAO, '') AS TIPO_UNIDADE_MEDIDA_PRODUTO_DESCRICAO,
       nullif(TIPO_UNIDADE_MEDIDA_PRODUTO_SIGLA, '') AS TIPO_UNIDADE_MEDIDA_PRODUTO_SIGLA FROM survey_raw
