"""Batch-by-batch loads, restarts and streams over made-up weekly deliveries.

Each result is compared with the set-based statement of the same load in
DuckDB, an independent formulation of the sequential process."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfstar.jobs.reference_sql import reference_sql
from shelfstar.plans.survey import STAGED_SURVEY_SCHEMA
from shelfstar.plans.warehouse import Warehouse
from shelfstar.sources.storage import Table
from shelfstar.streaming import deliveries
from tests.helpers import duckdb_frame, rows_of
from tests.survey_rows import CATALOGUE, catalogue_frame, survey_frame, survey_line

FACT_COLS = ["sk_data", "sk_produto", "sk_bairro", "sk_estabelecimento", "sk_unidade_medida", "sk_embalagem",
             "dt_pesquisa", "vl_preco_pesquisado"]


def weekly_lines():
    w1, w2, w3 = "pesquisa_c1_20190701.csv", "pesquisa_c1_20190708.csv", "pesquisa_c2_20190715.csv"
    return [
        survey_line(w1, 2, DATA_PESQUISA="01/07/2019"),
        survey_line(w1, 3, DATA_PESQUISA="03/07/2019", CODIGO_BAIRRO="9", DESCRICAO_BAIRRO="CENTRO"),
        survey_line(w1, 4, DATA_PESQUISA="03/07/2019", CODIGO_BAIRRO="9", DESCRICAO_BAIRRO="CENTRO"),
        survey_line(w1, 5, DATA_PESQUISA="2/7/2019", PRECO_PESQUISADO=None, CODIGO_PRODUTO="99"),
        # second week: a late line, a renamed known neighbourhood, a new store in two spellings
        survey_line(w2, 2, DATA_PESQUISA="02/07/2019", PRECO_PESQUISADO="4"),
        survey_line(w2, 3, DATA_PESQUISA="08/07/2019", DESCRICAO_BAIRRO="VILA NORTE II"),
        survey_line(w2, 4, DATA_PESQUISA="09/07/2019", CODIGO_ESTABELECIMENTO="5", ESTABELECIMENTO_REDE="REDE B"),
        survey_line(w2, 5, DATA_PESQUISA="09/07/2019", CODIGO_ESTABELECIMENTO="5", ESTABELECIMENTO_REDE="REDE B "),
        # third week, another city, delivered twice
        survey_line(w3, 2, DATA_PESQUISA="15/07/2019", CODIGO_BAIRRO="31", DESCRICAO_BAIRRO="SÃO PEDRO",
                    CIDADE_ESTABELECIMENTO="LONDRINA", CODIGO_TIPO_EMBALAGEM_PRODUTO="4.0",
                    TIPO_EMBALAGEM_PRODUTO_DESCRICAO="CAIXA", TIPO_EMBALAGEM_PRODUTO_SIGLA="CXA"),
        survey_line(w3, 2, DATA_PESQUISA="15/07/2019", CODIGO_BAIRRO="31", DESCRICAO_BAIRRO="SÃO PEDRO",
                    CIDADE_ESTABELECIMENTO="LONDRINA", CODIGO_TIPO_EMBALAGEM_PRODUTO="4.0",
                    TIPO_EMBALAGEM_PRODUTO_DESCRICAO="CAIXA", TIPO_EMBALAGEM_PRODUTO_SIGLA="CXA"),
        survey_line(w3, 3, DATA_PESQUISA="10/07/2019", PRECO_PESQUISADO="7,5"),
    ]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("deliveries"))
    survey_frame(spark, weekly_lines()).write.parquet(folder + "/survey_raw.parquet")
    catalogue_frame(spark, CATALOGUE).write.parquet(folder + "/catalogue_raw.parquet")
    return folder


def expected(name, source):
    return rows_of(duckdb_frame(reference_sql(name), source))


def read_lines(spark, source):
    return (spark.read.parquet(source + "/survey_raw.parquet"),
            spark.read.parquet(source + "/catalogue_raw.parquet"))


class Stop(Exception):
    pass


def test_a_later_file_of_a_loaded_week_is_loaded_or_counted(spark, source, tmp_path):
    lines, cat = read_lines(spark, source)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    catalogue = wh.stage_catalogue(cat)
    logs = []
    for batch in (0, 1):
        logs += deliveries.load_micro_batch(wh, catalogue, lines.where(F.col("src_line") % 2 == batch), batch)
    assert sum(x.staged_rows for x in logs) == lines.count()
    assert sum(x.loaded_rows for x in logs) == wh.read("f_pesquisa").count()
    assert deliveries.load_micro_batch(wh, catalogue, lines.where("src_line % 2 = 0"), 0) is not None
    assert sum(x.loaded_rows for x in logs) == wh.read("f_pesquisa").count()
