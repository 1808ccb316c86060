SELECT DATA_PESQUISA, PRECO_PESQUISADO, CODIGO_PRODUTO, CODIGO_BAIRRO, DESCRICAO_BAIRRO, CIDADE_ESTABELECIMENTO,
       CODIGO_ESTABELECIMENTO, CODIGO_ESTABELECIMENTO_FILIAL, ENDERECO_ESTABELECIMENTO,
       NUMERO_ENDERECO_ESTABELECIMENTO, COMPLEMENTO_ENDERECO_ESTABELECIMENTO, TELEFONE_ESTABELECIMENTO,
       ESTABELECIMENTO_REDE, ESTABELECIMENTO_RAZAO_SOCIAL, CODIGO_TIPO_EMBALAGEM_PRODUTO,
       TIPO_EMBALAGEM_PRODUTO_DESCRICAO, TIPO_EMBALAGEM_PRODUTO_SIGLA, CODIGO_TIPO_UNIDADE_MEDIDA_PRODUTO,
       TIPO_UNIDADE_MEDIDA_PRODUTO_DESCRICAO, TIPO_UNIDADE_MEDIDA_PRODUTO_SIGLA
FROM period_cut
