, one_copy AS (
    SELECT DISTINCT * FROM survey_raw
), copies AS (
    SELECT src_file, max(n)::BIGINT AS copies, count(*)::BIGINT AS n_lines
    FROM (SELECT src_file, src_line, count(*) AS n FROM survey_raw GROUP BY src_file, src_line) c
    GROUP BY src_file
), contents AS (
    SELECT src_file, count(*) AS n_distinct FROM (
        SELECT DISTINCT src_file, DATA_PESQUISA, PRECO_PESQUISADO, CODIGO_PRODUTO, CODIGO_BAIRRO, DESCRICAO_BAIRRO,
               CIDADE_ESTABELECIMENTO, CODIGO_ESTABELECIMENTO, CODIGO_ESTABELECIMENTO_FILIAL, ENDERECO_ESTABELECIMENTO,
               NUMERO_ENDERECO_ESTABELECIMENTO, COMPLEMENTO_ENDERECO_ESTABELECIMENTO, TELEFONE_ESTABELECIMENTO,
               ESTABELECIMENTO_REDE, ESTABELECIMENTO_RAZAO_SOCIAL, CODIGO_TIPO_EMBALAGEM_PRODUTO,
               TIPO_EMBALAGEM_PRODUTO_DESCRICAO, TIPO_EMBALAGEM_PRODUTO_SIGLA, CODIGO_TIPO_UNIDADE_MEDIDA_PRODUTO,
               TIPO_UNIDADE_MEDIDA_PRODUTO_DESCRICAO, TIPO_UNIDADE_MEDIDA_PRODUTO_SIGLA
        FROM one_copy) d GROUP BY src_file
), dated AS (
    SELECT src_file, strptime(regexp_extract(src_file, '([0-9]{8})\.csv$', 1), '%Y%m%d')::DATE AS delivery_week,
           strptime(DATA_PESQUISA, '%d/%m/%Y')::DATE AS d, PRECO_PESQUISADO
    FROM one_copy
)
SELECT d.src_file, min(d.delivery_week) AS delivery_week, min(c.copies) AS copies, min(c.n_lines) AS n_lines,
       (min(c.n_lines) - min(t.n_distinct))::BIGINT AS n_repeat_lines, min(d.d) AS min_date, max(d.d) AS max_date,
       count(*) FILTER (WHERE d.d < d.delivery_week)::BIGINT AS n_late,
       count(*) FILTER (WHERE d.PRECO_PESQUISADO IS NULL)::BIGINT AS n_null_price
FROM dated d JOIN copies c ON c.src_file = d.src_file JOIN contents t ON t.src_file = d.src_file
GROUP BY d.src_file
