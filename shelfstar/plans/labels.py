"""Standard spellings of the labels that survey lines repeat, and a star that uses them.

Each code's standard label is its most frequent spelling.  Lines are counted
per code and spelling before anything is compared, so a hot code costs no more
than its number of spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.functions import cleanse as cl
from shelfstar.plans import survey as sv

#: Star column: the code that it belongs to, the delivered text, and the label of a code without any text.
LABELS = {
    "ds_bairro": ("CODIGO_BAIRRO", cl.clean_spacing, "DESCRICAO_BAIRRO", sv.NOT_REPORTED),
    "no_cidade": ("CODIGO_BAIRRO", F.col, "CIDADE_ESTABELECIMENTO", sv.DEFAULT_CITY),
    "ds_embalagem": ("CODIGO_TIPO_EMBALAGEM_PRODUTO", F.col, "TIPO_EMBALAGEM_PRODUTO_DESCRICAO", None),
    "ds_embalagem_sigla": ("CODIGO_TIPO_EMBALAGEM_PRODUTO", F.col, "TIPO_EMBALAGEM_PRODUTO_SIGLA", None),
    "ds_unidade_medida": ("CODIGO_TIPO_UNIDADE_MEDIDA_PRODUTO", F.col, "TIPO_UNIDADE_MEDIDA_PRODUTO_DESCRICAO", None),
    "ds_unidade_medida_sigla": ("CODIGO_TIPO_UNIDADE_MEDIDA_PRODUTO", F.col, "TIPO_UNIDADE_MEDIDA_PRODUTO_SIGLA", None),
    "ds_rede": ("CODIGO_ESTABELECIMENTO", F.col, "ESTABELECIMENTO_REDE", None),
}
#: The star's column with each code.
STAR_CODES = {"CODIGO_BAIRRO": "cd_bairro", "CODIGO_TIPO_EMBALAGEM_PRODUTO": "cd_embalagem",
              "CODIGO_TIPO_UNIDADE_MEDIDA_PRODUTO": "cd_unidade_medida", "CODIGO_ESTABELECIMENTO": "cd_rede"}


def standard_labels(lines: DataFrame) -> DataFrame:
    """column_name, code, label, n_spellings and n_corrected (lines that another spelling has) of every label.

    Of equally frequent spellings the first in code-point order wins."""
    cells = [F.struct(F.lit(name).alias("column_name"), cl.integer_code(code, code).alias("code"), clean(text).alias("value"))
             for name, (code, clean, text, _) in LABELS.items()]
    counts = (lines.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
              .groupBy("column_name", "code", "value").agg(F.count(F.lit(1)).alias("n")))
    best = Window.partitionBy("column_name", "code").orderBy(F.col("value").isNull(), F.desc("n"), "value")
    used = F.col("value").isNotNull()
    labels = counts.withColumn("place", F.row_number().over(best)).groupBy("column_name", "code").agg(
        F.max(F.when(F.col("place") == 1, F.col("value"))).alias("label"), F.count_if(used).alias("n_spellings"),
        F.coalesce(F.sum(F.when(used & (F.col("place") > 1), F.col("n"))), F.lit(0)).alias("n_corrected"))
    default = F.create_map(*[F.lit(x) for name, (*_, value) in LABELS.items() if value for x in (name, value)])
    return labels.withColumn("label", F.coalesce("label", default[F.col("column_name")]))


def relabelled(star: DataFrame, labels: DataFrame) -> DataFrame:
    """The star with standard labels; members that no line names, such as unknown ones, keep theirs."""
    columns, out = star.columns, star
    for source, code in STAR_CODES.items():
        names = [name for name, (own, *_) in LABELS.items() if own == source]
        wide = labels.where(F.col("column_name").isin(names)).groupBy(F.col("code").alias("_code")).agg(
            *[F.max(F.when(F.col("column_name") == name, F.col("label"))).alias(f"_{name}") for name in names])
        out = out.join(wide, F.col(code).cast("long") == F.col("_code"), "left").drop("_code")
        out = out.withColumns({name: F.coalesce(f"_{name}", name) for name in names})
    return out.select(*columns)
