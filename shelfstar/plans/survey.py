"""The supermarket price-survey warehouse: schemas, cleansing and dimension specs.

Raw deliveries are ``;``-delimited text files with the upper-case columns
below.  They are staged as text, cleansed with native column expressions,
and loaded into a star of six dimensions and one fact table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)

from shelfstar.functions import calendar as cal
from shelfstar.functions import cleanse as cl
from shelfstar.operators.dimension import DimensionSpec, first_per_key
from shelfstar.workspace import built_once, ensure_checkpoint_dir

# Columns of a survey delivery file, in file order.
SURVEY_COLUMNS = [
    "DATA_PESQUISA", "PRECO_PESQUISADO", "CODIGO_PRODUTO", "CODIGO_BAIRRO", "DESCRICAO_BAIRRO",
    "CIDADE_ESTABELECIMENTO", "CODIGO_ESTABELECIMENTO", "CODIGO_ESTABELECIMENTO_FILIAL",
    "ENDERECO_ESTABELECIMENTO", "NUMERO_ENDERECO_ESTABELECIMENTO",
    "COMPLEMENTO_ENDERECO_ESTABELECIMENTO", "TELEFONE_ESTABELECIMENTO", "ESTABELECIMENTO_REDE",
    "ESTABELECIMENTO_RAZAO_SOCIAL", "CODIGO_TIPO_EMBALAGEM_PRODUTO",
    "TIPO_EMBALAGEM_PRODUTO_DESCRICAO", "TIPO_EMBALAGEM_PRODUTO_SIGLA",
    "CODIGO_TIPO_UNIDADE_MEDIDA_PRODUTO", "TIPO_UNIDADE_MEDIDA_PRODUTO_DESCRICAO",
    "TIPO_UNIDADE_MEDIDA_PRODUTO_SIGLA",
]
# Columns of the product catalogue file, in file order.
CATALOGUE_COLUMNS = ["CODIGO_PRODUTO", "PRODUTO_DESCRICAO", "CATEGORIA_PRODUTO",
                     "TIPO_EMBALAGEM_PRODUTO_SIGLA", "UNIDADE"]

# Survey columns that must hold a value for a load to go ahead.
REQUIRED_COLUMNS = ["DATA_PESQUISA", "CODIGO_PRODUTO", "CODIGO_BAIRRO", "CODIGO_ESTABELECIMENTO",
                    "CODIGO_ESTABELECIMENTO_FILIAL", "NUMERO_ENDERECO_ESTABELECIMENTO",
                    "CODIGO_TIPO_EMBALAGEM_PRODUTO", "CODIGO_TIPO_UNIDADE_MEDIDA_PRODUTO"]
INTEGER_COLUMNS = [c for c in REQUIRED_COLUMNS if c != "DATA_PESQUISA"]

NOT_REPORTED = "Não informado"     # default neighbourhood name
DEFAULT_CITY = "CURITIBA"          # default city
NO_WATERMARK = dt.date(1900, 1, 1)  # watermark of an empty fact table; sentinel calendar date
CALENDAR_START = dt.date(2019, 1, 1)
CALENDAR_END = dt.date(2019, 12, 31)

PRICE_TYPE = DecimalType(12, 2)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


STAGED_SURVEY_SCHEMA = _schema(("src_file", StringType()), ("src_line", LongType()),
                               *[(c, StringType()) for c in SURVEY_COLUMNS])
STAGED_CATALOGUE_SCHEMA = _schema(("src_line", LongType()), *[(c, StringType()) for c in CATALOGUE_COLUMNS])

D_DATA = _schema(("sk_data", LongType()), ("dt_referencia", DateType()), ("dt_ano", IntegerType()),
                 ("dt_trimestre", IntegerType()), ("dt_mes", IntegerType()), ("dt_dia", IntegerType()),
                 ("nu_dia_do_ano", IntegerType()), ("ds_estacao", StringType()),
                 ("nu_semana", IntegerType()), ("nu_dia_da_semana", IntegerType()),
                 ("ds_dia_da_semana", StringType()))
D_BAIRRO = _schema(("sk_bairro", LongType()), ("cd_bairro", LongType()), ("ds_bairro", StringType()),
                   ("no_cidade", StringType()))
D_EMBALAGEM = _schema(("sk_embalagem", LongType()), ("cd_embalagem", LongType()),
                      ("ds_embalagem", StringType()), ("ds_embalagem_sigla", StringType()))
D_ESTABELECIMENTO = _schema(("sk_estabelecimento", LongType()), ("cd_estabelecimento", StringType()),
                            ("cd_rede", StringType()), ("cd_filial", StringType()),
                            ("ds_endereco", StringType()), ("nu_endereco", StringType()),
                            ("ds_complemento_endereco", StringType()), ("nu_telefone", StringType()),
                            ("ds_rede", StringType()), ("ds_razao_social", StringType()))
D_PRODUTO = _schema(("sk_produto", LongType()), ("cd_produto", LongType()), ("ds_produto", StringType()),
                    ("ds_categoria", StringType()), ("qtd_medida", DoubleType()))
D_UNIDADE_MEDIDA = _schema(("sk_unidade_medida", LongType()), ("cd_unidade_medida", LongType()),
                           ("ds_unidade_medida", StringType()), ("ds_unidade_medida_sigla", StringType()))
F_PESQUISA = _schema(("sk_data", LongType()), ("sk_produto", LongType()), ("sk_bairro", LongType()),
                     ("sk_estabelecimento", LongType()), ("sk_unidade_medida", LongType()),
                     ("sk_embalagem", LongType()), ("dt_pesquisa", DateType()),
                     ("vl_preco_pesquisado", PRICE_TYPE), ("dt_carga", TimestampNTZType()))
# Stored with each fact row, but not part of the table: the delivered line that it came from.
FACT_PROVENANCE = _schema(("src_file", StringType()), ("src_line", LongType()))
FACT_KEYS = ["sk_data", "sk_produto", "sk_bairro", "sk_estabelecimento", "sk_unidade_medida", "sk_embalagem"]


MISTYPED_PRICES = _schema(("src_file", StringType()), ("src_line", LongType()), ("dt_pesquisa", DateType()), ("cd_produto", LongType()),
                          ("vl_preco_pesquisado", PRICE_TYPE), ("median_price", DecimalType(13, 3)))

# ---------------------------------------------------------------------------
# Cleansing


def neighbourhood_name(col="DESCRICAO_BAIRRO"):
    return cl.clean_spacing(cl.fill_default(col, NOT_REPORTED))


def city_name(col="CIDADE_ESTABELECIMENTO"):
    return cl.fill_default(col, DEFAULT_CITY)


def typed_observations(staged: DataFrame) -> DataFrame:
    """Every staged survey line, typed: date, exact price, integer codes, labels.

    A NULL or malformed code or date fails the job rather than producing
    rows."""
    return staged.select(*_observation_columns())


@built_once
def _observation_columns() -> list[Column]:
    return [
        F.col("src_file"), F.col("src_line").cast("long").alias("src_line"),
        cl.day_first_date("DATA_PESQUISA", "DATA_PESQUISA").alias("dt_pesquisa"),
        cl.decimal_comma("PRECO_PESQUISADO", name="PRECO_PESQUISADO").alias("vl_preco_pesquisado"),
        cl.integer_code("CODIGO_PRODUTO", "CODIGO_PRODUTO").alias("cd_produto"),
        cl.integer_code("CODIGO_BAIRRO", "CODIGO_BAIRRO").alias("cd_bairro"),
        neighbourhood_name().alias("ds_bairro"),
        city_name().alias("no_cidade"),
        cl.integer_code("CODIGO_ESTABELECIMENTO", "CODIGO_ESTABELECIMENTO").alias("cd_rede"),
        cl.integer_code("CODIGO_ESTABELECIMENTO_FILIAL", "CODIGO_ESTABELECIMENTO_FILIAL").alias("cd_filial"),
        cl.integer_code("CODIGO_TIPO_EMBALAGEM_PRODUTO", "CODIGO_TIPO_EMBALAGEM_PRODUTO").alias("cd_embalagem"),
        cl.integer_code("CODIGO_TIPO_UNIDADE_MEDIDA_PRODUTO",
                        "CODIGO_TIPO_UNIDADE_MEDIDA_PRODUTO").alias("cd_unidade_medida"),
    ]


def typed_catalogue(staged: DataFrame) -> DataFrame:
    """Every catalogue line typed, flagged when it is the first line of its code."""
    typed = staged.select(
        F.col("src_line").cast("long").alias("src_line"),
        cl.integer_code("CODIGO_PRODUTO", "CODIGO_PRODUTO").alias("cd_produto"),
        F.col("PRODUTO_DESCRICAO").alias("ds_produto"),
        F.col("CATEGORIA_PRODUTO").alias("ds_categoria"),
        cl.pack_quantity("UNIDADE", "UNIDADE").alias("qtd_medida"),
    )
    # The catalogue has one line per product (it does not grow with the
    # survey); the first line per code is found with a grouped minimum.
    first = typed.groupBy("cd_produto").agg(F.min("src_line").alias("_kept"))
    return typed.join(first, "cd_produto").select(
        "src_line", "cd_produto", "ds_produto", "ds_categoria", "qtd_medida",
        (F.col("src_line") == F.col("_kept")).alias("is_kept"))


# ---------------------------------------------------------------------------
# Dimension candidates, in stored form


def calendar_members(spark: SparkSession, start: dt.date = CALENDAR_START,
                     end: dt.date = CALENDAR_END) -> DataFrame:
    spine = cal.date_spine(spark, start, end)
    return spine.select("dt_referencia", *cal.calendar_attributes("dt_referencia"))


def _store_columns():
    chain = cl.pad_code(cl.integer_code("CODIGO_ESTABELECIMENTO", "CODIGO_ESTABELECIMENTO"), 2)
    branch = cl.pad_code(cl.integer_code("CODIGO_ESTABELECIMENTO_FILIAL", "CODIGO_ESTABELECIMENTO_FILIAL"), 4)
    return [
        F.concat(chain, branch).alias("cd_estabelecimento"),
        chain.alias("cd_rede"),
        branch.alias("cd_filial"),
        F.col("ENDERECO_ESTABELECIMENTO").alias("ds_endereco"),
        cl.integer_code("NUMERO_ENDERECO_ESTABELECIMENTO",
                        "NUMERO_ENDERECO_ESTABELECIMENTO").cast("string").alias("nu_endereco"),
        F.col("COMPLEMENTO_ENDERECO_ESTABELECIMENTO").alias("ds_complemento_endereco"),
        cl.clean_phone("TELEFONE_ESTABELECIMENTO").alias("nu_telefone"),
        F.col("ESTABELECIMENTO_REDE").alias("ds_rede"),
        F.col("ESTABELECIMENTO_RAZAO_SOCIAL").alias("ds_razao_social"),
    ]


# The delivered columns that each survey-drawn dimension's members come from.
MEMBER_TEXTS = {
    "d_bairro": ["CODIGO_BAIRRO", "DESCRICAO_BAIRRO", "CIDADE_ESTABELECIMENTO"],
    "d_embalagem": ["CODIGO_TIPO_EMBALAGEM_PRODUTO", "TIPO_EMBALAGEM_PRODUTO_DESCRICAO", "TIPO_EMBALAGEM_PRODUTO_SIGLA"],
    "d_unidade_medida": ["CODIGO_TIPO_UNIDADE_MEDIDA_PRODUTO", "TIPO_UNIDADE_MEDIDA_PRODUTO_DESCRICAO", "TIPO_UNIDADE_MEDIDA_PRODUTO_SIGLA"],
    "d_estabelecimento": ["CODIGO_ESTABELECIMENTO", "CODIGO_ESTABELECIMENTO_FILIAL", "ENDERECO_ESTABELECIMENTO", "NUMERO_ENDERECO_ESTABELECIMENTO",
                          "COMPLEMENTO_ENDERECO_ESTABELECIMENTO", "TELEFONE_ESTABELECIMENTO", "ESTABELECIMENTO_REDE", "ESTABELECIMENTO_RAZAO_SOCIAL"],
}


@built_once
def _member_columns():
    """Stored-form columns of the four dimensions drawn from survey lines."""
    return {
        "d_bairro": [cl.integer_code("CODIGO_BAIRRO", "CODIGO_BAIRRO").alias("cd_bairro"),
                     neighbourhood_name().alias("ds_bairro"), city_name().alias("no_cidade")],
        "d_embalagem": [
            cl.integer_code("CODIGO_TIPO_EMBALAGEM_PRODUTO", "CODIGO_TIPO_EMBALAGEM_PRODUTO").alias("cd_embalagem"),
            F.col("TIPO_EMBALAGEM_PRODUTO_DESCRICAO").alias("ds_embalagem"),
            F.col("TIPO_EMBALAGEM_PRODUTO_SIGLA").alias("ds_embalagem_sigla")],
        "d_unidade_medida": [
            cl.integer_code("CODIGO_TIPO_UNIDADE_MEDIDA_PRODUTO",
                            "CODIGO_TIPO_UNIDADE_MEDIDA_PRODUTO").alias("cd_unidade_medida"),
            F.col("TIPO_UNIDADE_MEDIDA_PRODUTO_DESCRICAO").alias("ds_unidade_medida"),
            F.col("TIPO_UNIDADE_MEDIDA_PRODUTO_SIGLA").alias("ds_unidade_medida_sigla")],
        "d_estabelecimento": _store_columns(),
    }


def survey_dimension_members(staged: DataFrame) -> DataFrame:
    """Distinct candidate members of all survey-drawn dimensions in one pass, with the dimension's name as ``_dimension``.

    One grouping-sets aggregate reads the staged lines once and shuffles
    once for the four dimensions; a row has values in its own dimension's
    columns only.  Partial aggregation keeps the shuffle to distinct
    members per task, so hot codes cost nothing extra."""
    groups = _member_columns()
    projected = staged.select(*[c for cols in groups.values() for c in cols])
    names = {dim: [f.name for f in _dimension_schema(dim).fields[1:]] for dim in groups}
    all_cols = [c for dim in groups for c in names[dim]]
    grouped = projected.groupingSets([names[dim] for dim in groups], *all_cols) \
        .agg(F.grouping_id().alias("_gid"))
    n = len(all_cols)
    gids = {sum(1 << (n - 1 - i) for i, c in enumerate(all_cols) if c not in names[dim]): dim for dim in groups}
    return grouped.select(F.expr(f"CASE _gid {' '.join(f"WHEN {gid} THEN '{dim}'" for gid, dim in gids.items())} END").alias("_dimension"), *all_cols)


def _dimension_schema(name: str) -> StructType:
    return {"d_bairro": D_BAIRRO, "d_embalagem": D_EMBALAGEM, "d_unidade_medida": D_UNIDADE_MEDIDA,
            "d_estabelecimento": D_ESTABELECIMENTO}[name]


def members_by(staged: DataFrame, dimension: str, group: Column) -> DataFrame:
    """Distinct candidate members of one survey-drawn dimension in each ``_group`` of lines.

    Lines share few texts, so the distinct texts are stored first: the lines
    are read once, and each text is cleansed once and not once per line."""
    ensure_checkpoint_dir(staged.sparkSession)
    texts = staged.select(group.alias("_group"), *MEMBER_TEXTS[dimension]).distinct().checkpoint()
    return texts.select("_group", *_member_columns()[dimension]).distinct()


def neighbourhood_members(staged: DataFrame) -> DataFrame:
    return staged.select(*_member_columns()["d_bairro"]).distinct()


def packaging_members(staged: DataFrame) -> DataFrame:
    return staged.select(*_member_columns()["d_embalagem"]).distinct()


def unit_members(staged: DataFrame) -> DataFrame:
    return staged.select(*_member_columns()["d_unidade_medida"]).distinct()


def store_members(staged: DataFrame) -> DataFrame:
    return staged.select(*_store_columns()).distinct()


def product_members(staged_catalogue: DataFrame) -> DataFrame:
    """First catalogue line per code wins; later repeats are ignored."""
    typed = staged_catalogue.select(
        F.col("src_line").cast("long").alias("src_line"),
        cl.integer_code("CODIGO_PRODUTO", "CODIGO_PRODUTO").alias("cd_produto"),
        F.col("PRODUTO_DESCRICAO").alias("ds_produto"),
        F.col("CATEGORIA_PRODUTO").alias("ds_categoria"),
        cl.pack_quantity("UNIDADE", "UNIDADE").alias("qtd_medida"))
    return first_per_key(typed, ["cd_produto"], "src_line").drop("src_line")


# ---------------------------------------------------------------------------
# Dimension specs


def _labels(columns, code_columns=()):
    def build(key, label):
        return {c: (str(key) if c in code_columns else label) for c in columns}
    return build


def _calendar_sentinel(key, label):
    ints = ["dt_ano", "dt_trimestre", "dt_mes", "dt_dia", "nu_dia_do_ano", "nu_semana", "nu_dia_da_semana"]
    values = {c: key for c in ints}
    values.update(dt_referencia=NO_WATERMARK, ds_estacao=label, ds_dia_da_semana=label)
    return values


def _coded(code, labels):
    def build(key, label):
        values = {code: key}
        values.update({c: label for c in labels})
        return values
    return build


DIM_DATE = DimensionSpec(
    name="d_data", key="sk_data", schema=D_DATA,
    natural_key=lambda df: [F.col("dt_referencia")],
    order=lambda df: [F.col("dt_referencia")],
    sentinel=_calendar_sentinel)

DIM_NEIGHBOURHOOD = DimensionSpec(
    name="d_bairro", key="sk_bairro", schema=D_BAIRRO,
    natural_key=lambda df: [F.col("cd_bairro")],
    order=lambda df: [F.col("cd_bairro"), F.col("ds_bairro"), F.col("no_cidade")],
    sentinel=_coded("cd_bairro", ["ds_bairro", "no_cidade"]))

DIM_PACKAGING = DimensionSpec(
    name="d_embalagem", key="sk_embalagem", schema=D_EMBALAGEM,
    natural_key=lambda df: [F.col("cd_embalagem")],
    order=lambda df: [F.col("cd_embalagem"), F.col("ds_embalagem"), F.col("ds_embalagem_sigla")],
    sentinel=_coded("cd_embalagem", ["ds_embalagem", "ds_embalagem_sigla"]))

DIM_UNIT = DimensionSpec(
    name="d_unidade_medida", key="sk_unidade_medida", schema=D_UNIDADE_MEDIDA,
    natural_key=lambda df: [F.col("cd_unidade_medida")],
    order=lambda df: [F.col("cd_unidade_medida"), F.col("ds_unidade_medida"),
                      F.col("ds_unidade_medida_sigla")],
    sentinel=_coded("cd_unidade_medida", ["ds_unidade_medida", "ds_unidade_medida_sigla"]))

_STORE_TEXT = ["ds_endereco", "nu_endereco", "ds_complemento_endereco", "nu_telefone", "ds_rede",
               "ds_razao_social"]

DIM_STORE = DimensionSpec(
    name="d_estabelecimento", key="sk_estabelecimento", schema=D_ESTABELECIMENTO,
    natural_key=lambda df: [F.col("cd_rede").cast("long"), F.col("cd_filial").cast("long")],
    order=lambda df: [F.col("cd_rede").cast("long"), F.col("cd_filial").cast("long")]
    + [F.col(c) for c in _STORE_TEXT],
    sentinel=_labels([f.name for f in D_ESTABELECIMENTO.fields[1:]],
                     code_columns=("cd_estabelecimento", "cd_rede", "cd_filial", "nu_endereco")))


def _product_sentinel(key, label):
    return {"cd_produto": key, "ds_produto": label, "ds_categoria": label, "qtd_medida": float(key)}


DIM_PRODUCT = DimensionSpec(
    name="d_produto", key="sk_produto", schema=D_PRODUTO,
    natural_key=lambda df: [F.col("cd_produto")],
    order=lambda df: [F.col("cd_produto")],
    sentinel=_product_sentinel)

DIMENSIONS = [DIM_DATE, DIM_NEIGHBOURHOOD, DIM_PACKAGING, DIM_STORE, DIM_PRODUCT, DIM_UNIT]
