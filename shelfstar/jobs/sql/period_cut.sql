-- Rows of the raw export dated in July 2019, the date read in any of its
-- three forms and rewritten day first; the other columns unchanged.
SELECT src_file, src_line, strftime(d, '%d/%m/%Y') AS DATA_PESQUISA, PRECO_PESQUISADO, CODIGO_PRODUTO, CODIGO_BAIRRO,
       DESCRICAO_BAIRRO, CIDADE_ESTABELECIMENTO, CODIGO_ESTABELECIMENTO, CODIGO_ESTABELECIMENTO_FILIAL,
       ENDERECO_ESTABELECIMENTO, NUMERO_ENDERECO_ESTABELECIMENTO, COMPLEMENTO_ENDERECO_ESTABELECIMENTO,
       TELEFONE_ESTABELECIMENTO, ESTABELECIMENTO_REDE, ESTABELECIMENTO_RAZAO_SOCIAL, CODIGO_TIPO_EMBALAGEM_PRODUTO,
       TIPO_EMBALAGEM_PRODUTO_DESCRICAO, TIPO_EMBALAGEM_PRODUTO_SIGLA, CODIGO_TIPO_UNIDADE_MEDIDA_PRODUTO,
       TIPO_UNIDADE_MEDIDA_PRODUTO_DESCRICAO, TIPO_UNIDADE_MEDIDA_PRODUTO_SIGLA
FROM (
    SELECT coalesce(CASE WHEN regexp_full_match(DATA_PESQUISA, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                         THEN try_strptime(DATA_PESQUISA, '%d/%m/%Y') END,
                    CASE WHEN regexp_full_match(DATA_PESQUISA, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         THEN try_strptime(DATA_PESQUISA, '%Y-%m-%d') END,
                    CASE WHEN regexp_full_match(DATA_PESQUISA, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                         THEN try_strptime(DATA_PESQUISA, '%d/%m/%Y %H:%M:%S') END)::DATE AS d, *
    FROM survey_export
) dated
WHERE d BETWEEN DATE '2019-07-01' AND DATE '2019-07-31'
