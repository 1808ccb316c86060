"""Data-quality checks on staged files and on the loaded warehouse.

Each check is one aggregation pass producing a wide row of counters, which
is then unpivoted into one row per check, so a table is scanned once no
matter how many rules are counted.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.functions import calendar as cal
from shelfstar.functions import cleanse as cl
from shelfstar.operators.analysis import group_median
from shelfstar.operators.lookup import sized_broadcast
from shelfstar.plans import survey as sv
from shelfstar.sources.storage import Table
from shelfstar.workspace import built_once, ensure_checkpoint_dir

# Drafted maximum text lengths, per table and column, in characters.
MAX_LENGTHS = [
    ("d_produto", "ds_produto", 80), ("d_produto", "ds_categoria", 60),
    ("d_estabelecimento", "ds_endereco", 40), ("d_estabelecimento", "ds_complemento_endereco", 200),
    ("d_estabelecimento", "nu_endereco", 5), ("d_estabelecimento", "nu_telefone", 15),
    ("d_estabelecimento", "ds_rede", 15), ("d_estabelecimento", "ds_razao_social", 50),
    ("d_bairro", "ds_bairro", 20), ("d_bairro", "no_cidade", 30),
    ("d_unidade_medida", "ds_unidade_medida", 30), ("d_unidade_medida", "ds_unidade_medida_sigla", 2),
    ("d_embalagem", "ds_embalagem", 30), ("d_embalagem", "ds_embalagem_sigla", 3),
]


def unpivot_counts(wide: DataFrame, labels: list[tuple], label_names: list[str], value: str) -> DataFrame:
    """Turn one row of counters ``c0..cN`` into one row per label tuple."""
    rows = [F.struct(*[F.lit(v).alias(n) for v, n in zip(lab, label_names)],
                     F.col(f"c{i}").cast("long").alias(value)) for i, lab in enumerate(labels)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ---------------------------------------------------------------------------
# Staged files


def staged_survey_violations(staged: DataFrame) -> DataFrame:
    """Per (column, rule), the staged lines that break the load's format rules."""
    checks = survey_rule_checks()
    wide = staged.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, cond) in enumerate(checks)])
    return unpivot_counts(wide, [lab for lab, _ in checks], ["column_name", "rule"], "violations")


@built_once
def survey_rule_checks() -> list[tuple[tuple[str, str], Column]]:
    """((column, rule), condition true for a breaking line) for every load rule."""
    checks: list[tuple[tuple[str, str], Column]] = []
    for c in sv.REQUIRED_COLUMNS:
        checks.append(((c, "not_null"), F.col(c).isNull()))
    for c in sv.INTEGER_COLUMNS:
        checks.append(((c, "integer"), F.col(c).isNotNull() & ~cl.is_integer_text(c)))
    checks.append((("DATA_PESQUISA", "date"),
                   F.col("DATA_PESQUISA").isNotNull() & cl.try_day_first_date("DATA_PESQUISA").isNull()))
    checks.append((("PRECO_PESQUISADO", "price"),
                   F.col("PRECO_PESQUISADO").isNotNull() & ~cl.is_price_text("PRECO_PESQUISADO")))
    return checks


@built_once
def load_rule_counts() -> tuple[list[tuple[str, str]], list[Column]]:
    """(column, rule) of the rules that a load must keep, and the counts ``c0..cN`` of the lines that break them."""
    checks = [(label, broken) for label, broken in survey_rule_checks() if label[1] != "price"]
    return [label for label, _ in checks], [F.count_if(broken).alias(f"c{i}") for i, (_, broken) in enumerate(checks)]


def distinct_lines(staged: DataFrame) -> DataFrame:
    """Drop full-row duplicates (all columns, NULLs equal)."""
    return staged.distinct()


def delivery_manifest(staged: DataFrame) -> DataFrame:
    """Per delivered file: copies, lines, repeated lines, dates, late lines, missing prices.

    One scan, two aggregation levels: first one row per line of a file with
    its number of copies (which are identical), then one row per file.  Repeated lines are lines minus the
    distinct contents of the file.  A line's content is compared by its SHA-256, so its text isn't shuffled."""
    week = F.to_date(F.regexp_extract("src_file", r"([0-9]{8})\.csv$", 1), "yyyyMMdd")
    text = F.to_json(F.struct(*sv.SURVEY_COLUMNS), {"ignoreNullFields": "false"})
    lines = staged.select("src_file", "src_line", F.unhex(F.sha2(text, 256)).alias("line"), cl.try_day_first_date("DATA_PESQUISA").alias("day"),
                          F.col("PRECO_PESQUISADO").isNull().alias("no_price")).groupBy("src_file", "src_line", "line").agg(
        F.count(F.lit(1)).alias("n_copies"), F.min("day").alias("day"), F.max("no_price").alias("no_price"))
    d = F.col("day")
    out = lines.groupBy("src_file").agg(
        F.max("n_copies").alias("copies"), F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("line").alias("n_distinct"),
        F.min(d).alias("min_date"), F.max(d).alias("max_date"),
        F.count_if(d < week).alias("n_late"),
        F.count_if("no_price").alias("n_null_price"))
    return out.select("src_file", week.alias("delivery_week"), F.col("copies").cast("long"),
                      F.col("n_lines").cast("long"),
                      (F.col("n_lines") - F.col("n_distinct")).cast("long").alias("n_repeat_lines"),
                      "min_date", "max_date", F.col("n_late").cast("long"),
                      F.col("n_null_price").cast("long"))


def unknown_product_codes(staged: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Surveyed product codes absent from every catalogue line."""
    typed = staged.select(cl.integer_code("CODIGO_PRODUTO", "CODIGO_PRODUTO").alias("cd_produto"),
                          cl.day_first_date("DATA_PESQUISA", "DATA_PESQUISA").alias("d"),
                          cl.integer_code("CODIGO_ESTABELECIMENTO").alias("chain"),
                          cl.integer_code("CODIGO_ESTABELECIMENTO_FILIAL").alias("branch"))
    known = catalogue.select(cl.integer_code("CODIGO_PRODUTO", "CODIGO_PRODUTO").alias("cd_produto")).distinct()
    unknown = typed.join(sized_broadcast(known), "cd_produto", "left_anti")
    return unknown.groupBy("cd_produto").agg(
        F.count(F.lit(1)).alias("n_obs"), F.min("d").alias("first_date"), F.max("d").alias("last_date"),
        F.count_distinct("chain", "branch").alias("n_stores"))


def catalogue_repeated_codes(catalogue: DataFrame) -> DataFrame:
    """Codes on two or more catalogue lines, with the kept line and how repeats differ."""
    typed = catalogue.select(cl.integer_code("CODIGO_PRODUTO", "CODIGO_PRODUTO").alias("cd_produto"),
                             F.col("src_line").cast("long").alias("src_line"),
                             "PRODUTO_DESCRICAO", "CATEGORIA_PRODUTO")
    grouped = typed.groupBy("cd_produto").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min_by(F.struct("src_line", "PRODUTO_DESCRICAO", "CATEGORIA_PRODUTO"), "src_line").alias("k"),
        F.count_distinct("PRODUTO_DESCRICAO").alias("n_descriptions"),
        F.count_distinct("CATEGORIA_PRODUTO").alias("n_categories"))
    return grouped.where(F.col("n_lines") >= 2).select(
        "cd_produto", "n_lines", F.col("k.src_line").alias("kept_line"),
        F.col("k.PRODUTO_DESCRICAO").alias("kept_description"),
        F.col("k.CATEGORIA_PRODUTO").alias("kept_category"),
        F.col("n_descriptions").cast("long"), F.col("n_categories").cast("long"))


def validate_export_dates(export: DataFrame) -> DataFrame:
    """Count each date text form of the raw export, with the readable range."""
    c = F.col("DATA_PESQUISA")
    day_first = cl.try_day_first_date(c)
    iso = cl.try_iso_date(c)
    with_time = cl.try_day_first_time_date(c)
    form = (F.when(c.isNull(), "null").when(day_first.isNotNull(), "day_first")
            .when(iso.isNotNull(), "iso").when(with_time.isNotNull(), "day_first_time")
            .otherwise("invalid"))
    parsed = F.coalesce(day_first, iso, with_time)
    classed = export.select(form.alias("form"), parsed.alias("d"))
    counts = classed.groupBy("form").agg(F.count(F.lit(1)).alias("n_rows"),
                                         F.min("d").alias("min_date"), F.max("d").alias("max_date"))
    spark = export.sparkSession
    forms = spark.createDataFrame([(f,) for f in ["day_first", "iso", "day_first_time", "null", "invalid"]],
                                  "form string")
    return forms.join(F.broadcast(counts), "form", "left").select(
        "form", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.when(F.col("form").isin("null", "invalid"), F.lit(None)).otherwise(F.col("min_date"))
        .cast("date").alias("min_date"),
        F.when(F.col("form").isin("null", "invalid"), F.lit(None)).otherwise(F.col("max_date"))
        .cast("date").alias("max_date"))


# ---------------------------------------------------------------------------
# Loaded warehouse


# Natural-key column of each dimension, as named in audit output.
NATURAL_KEY_NAMES = {"d_data": "dt_referencia", "d_bairro": "cd_bairro", "d_embalagem": "cd_embalagem",
                     "d_estabelecimento": "cd_rede,cd_filial", "d_produto": "cd_produto",
                     "d_unidade_medida": "cd_unidade_medida"}


def _natural_key_text(spec_name: str) -> Column:
    if spec_name == "d_estabelecimento":
        return F.concat_ws("/", F.col("cd_rede"), F.col("cd_filial"))
    return F.col(NATURAL_KEY_NAMES[spec_name]).cast("string")


def dimension_key_conflicts(dims: dict[str, DataFrame]) -> DataFrame:
    """Natural keys held by two or more non-sentinel members, with the key lookups use."""
    parts = []
    for name in ["d_bairro", "d_embalagem", "d_unidade_medida", "d_estabelecimento"]:
        spec = next(s for s in sv.DIMENSIONS if s.name == name)
        df = dims[name].where(F.col(spec.key) > 0)
        grouped = df.groupBy(*spec.natural_key(df)).agg(F.count(F.lit(1)).alias("n_members"),
                                      F.min(spec.key).alias("kept_sk"),
                                      F.min(_natural_key_text(name)).alias("natural_key"))
        parts.append(grouped.where(F.col("n_members") > 1).select(
            F.lit(name).alias("dimension"), "natural_key", F.col("n_members").cast("long"),
            F.col("kept_sk").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Count violations of the drafted key, not-null, length and foreign-key rules.

    One row per check (70 in all), zero counts included.  The checks are
    computed when this is called."""
    labels: list[tuple[str, str, str]] = []
    frames = []
    for spec in sv.DIMENSIONS:
        df = tables[spec.name]
        checks: list[tuple[tuple[str, str, str], Column]] = []
        for f in spec.schema.fields:
            checks.append(((spec.name, "not_null", f.name), F.count_if(F.col(f.name).isNull())))
        for table, column, limit in MAX_LENGTHS:
            if table == spec.name:
                checks.append(((table, "max_length", column), F.count_if(F.length(column) > limit)))
        wide = df.agg(*[expr.alias(f"c{i}") for i, (_, expr) in enumerate(checks)])
        frames.append(unpivot_counts(wide, [lab for lab, _ in checks],
                                     ["table_name", "rule", "column_name"], "violations"))
        dup = df.groupBy(spec.key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1) \
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("c0"))
        frames.append(unpivot_counts(dup, [(spec.name, "primary_key", spec.key)],
                                     ["table_name", "rule", "column_name"], "violations"))
        nk = spec.natural_key(df)
        nk_name = NATURAL_KEY_NAMES[spec.name]
        conflicts = df.groupBy(*nk).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1) \
            .agg(F.count(F.lit(1)).alias("c0"))
        frames.append(unpivot_counts(conflicts, [(spec.name, "natural_key_conflict", nk_name)],
                                     ["table_name", "rule", "column_name"], "violations"))
    fact = tables["f_pesquisa"]
    flags = fact.select(*sv.FACT_KEYS)
    fk_checks = []
    for spec in sv.DIMENSIONS:
        keys = tables[spec.name].select(F.col(spec.key), F.lit(True).alias(f"_in_{spec.key}")).distinct()
        flags = flags.join(sized_broadcast(keys), spec.key, "left")
        fk_checks.append(((("f_pesquisa", "foreign_key", spec.key)),
                          F.count_if(F.col(f"_in_{spec.key}").isNull())))
    wide = flags.agg(*[expr.alias(f"c{i}") for i, (_, expr) in enumerate(fk_checks)])
    frames.append(unpivot_counts(wide, [lab for lab, _ in fk_checks],
                                 ["table_name", "rule", "column_name"], "violations"))
    # Each piece is an independent scan returning a few counters; they run
    # side by side and the 70 counters form the result.
    with ThreadPoolExecutor(max_workers=8) as pool:
        rows = [tuple(r) for part in pool.map(lambda f: f.collect(), frames) for r in part]
    return fact.sparkSession.createDataFrame(
        rows, "table_name string, rule string, column_name string, violations bigint")


def survey_coverage_by_week_city(staged: DataFrame) -> DataFrame:
    """Observations, stores, products and neighbourhoods per survey week and city."""
    # Copies of a line are equal, so the columns needed tell them apart from other lines.
    typed = sv.typed_observations(staged).select("src_file", "src_line", "dt_pesquisa", "no_cidade", "cd_rede", "cd_filial",
                                                 "cd_produto", "cd_bairro").distinct()
    return typed.groupBy(cal.week_start("dt_pesquisa").alias("week_start"), "no_cidade").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count_distinct("cd_rede", "cd_filial").alias("n_stores"),
        F.count_distinct("cd_produto").alias("n_products"),
        F.count_distinct("cd_bairro").alias("n_neighbourhoods"))


def without_copies(lines: DataFrame) -> DataFrame:
    """Survey lines, each once however often its file was delivered.

    Only the lines of files that have copies are dealt out to drop them; the
    text of all others isn't shuffled."""
    ensure_checkpoint_dir(lines.sparkSession)
    copied = lines.groupBy("src_file", "src_line").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(F.col("src_file").alias("_file")).distinct()
    files = sized_broadcast(copied.checkpoint())
    same = F.col("src_file").eqNullSafe(F.col("_file"))
    return lines.join(files, same, "left_anti").unionByName(lines.join(files, same, "left_semi").dropDuplicates(["src_file", "src_line"]))


def mistyped_prices(lines: DataFrame, factor: float = 10) -> DataFrame:
    """Survey lines, given once each, that are priced above ``factor`` times their product's median, with that median."""
    ensure_checkpoint_dir(lines.sparkSession)
    typed = sv.typed_observations(lines).select("src_file", "src_line", "dt_pesquisa", "cd_produto", "vl_preco_pesquisado")
    medians = group_median(typed, ["cd_produto"], "vl_preco_pesquisado", "median_price")
    medians = medians.withColumn("median_price", F.col("median_price").cast("decimal(13,3)")).checkpoint()
    joined = typed.join(sized_broadcast(medians), "cd_produto")
    return joined.where(F.col("vl_preco_pesquisado") > F.lit(Decimal(str(factor))) * F.col("median_price")).select(
        "src_file", "src_line", "dt_pesquisa", "cd_produto", "vl_preco_pesquisado", "median_price")


def split_mistyped(lines: DataFrame, quarantine: Table, clean: Table, factor: float = 10) -> DataFrame:
    """Write the mistyped lines to one table and all others, unchanged and once each, to another; return the former."""
    once = without_copies(lines)
    quarantine.replace(mistyped_prices(once, factor))
    found = quarantine.read()
    clean.replace(once.join(sized_broadcast(found.select("src_file", "src_line")), ["src_file", "src_line"], "left_anti"))
    return found
