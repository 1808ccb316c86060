"""Made-up survey and catalogue lines for tests (not real survey data)."""

from shelfstar.plans.survey import CATALOGUE_COLUMNS, STAGED_CATALOGUE_SCHEMA, STAGED_SURVEY_SCHEMA, SURVEY_COLUMNS

_DEFAULTS = {
    "DATA_PESQUISA": "01/07/2019", "PRECO_PESQUISADO": "3,49", "CODIGO_PRODUTO": "10", "CODIGO_BAIRRO": "7",
    "DESCRICAO_BAIRRO": "VILA NORTE", "CIDADE_ESTABELECIMENTO": None, "CODIGO_ESTABELECIMENTO": "3",
    "CODIGO_ESTABELECIMENTO_FILIAL": "12", "ENDERECO_ESTABELECIMENTO": "RUA UM",
    "NUMERO_ENDERECO_ESTABELECIMENTO": "120", "COMPLEMENTO_ENDERECO_ESTABELECIMENTO": "LOJA 2",
    "TELEFONE_ESTABELECIMENTO": "30001020.0", "ESTABELECIMENTO_REDE": "REDE A",
    "ESTABELECIMENTO_RAZAO_SOCIAL": "MERCADO A LTDA", "CODIGO_TIPO_EMBALAGEM_PRODUTO": "2",
    "TIPO_EMBALAGEM_PRODUTO_DESCRICAO": "Pacote", "TIPO_EMBALAGEM_PRODUTO_SIGLA": "PCT",
    "CODIGO_TIPO_UNIDADE_MEDIDA_PRODUTO": "1", "TIPO_UNIDADE_MEDIDA_PRODUTO_DESCRICAO": "Quilo",
    "TIPO_UNIDADE_MEDIDA_PRODUTO_SIGLA": "KG",
}


def survey_line(src_file="pesquisa_t1_20190701.csv", src_line=2, **values):
    row = dict(_DEFAULTS)
    row.update(values)
    return (src_file, src_line, *[row[c] for c in SURVEY_COLUMNS])


def survey_frame(spark, lines):
    return spark.createDataFrame(lines, STAGED_SURVEY_SCHEMA)


def catalogue_frame(spark, rows):
    """rows: (src_line, code, description, category, packaging, size)."""
    return spark.createDataFrame(rows, STAGED_CATALOGUE_SCHEMA)


CATALOGUE = [
    (2, "10", "Arroz Tipo 1", "MERCEARIA SECA", "PCT", "1KG"),
    (3, "11", "Feijão Preto", "MERCEARIA SECA", "PCT", " 500GR"),
    (4, "12", "Banana \"Prata\"", "HORTIFRUTIGRANJEIROS", "KG ", "1KG"),
    (5, "10", "Panetone", "SAZONAIS E FESTAS", "CXA", "500GR\t"),
]

assert len(CATALOGUE_COLUMNS) == 5
