"""Delimited files, scans and projections on small hand-written files."""

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfstar.operators.projection import select_rename
from shelfstar.sources.delimited import NULL_MARKERS, read_delimited, write_delimited
from shelfstar.sources.scan import scan
from shelfstar.sources.storage import SPREAD_BYTES, Table, spread_input


def write_text(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_quotes_empty_fields_and_line_numbers(spark, scratch_dir):
    # Made-up catalogue lines with a bare quote, an unbalanced quote and an empty field.
    path = os.path.join(scratch_dir, "produto.csv")
    write_text(path, ["CODIGO_PRODUTO;PRODUTO_DESCRICAO;UNIDADE",
                      '1;Cha "Marca";500GR',
                      '2;Bolo A/B"MARCA;1KG',
                      '3;;  2LT ',
                      '4;"Aberto;1UN'])
    rows = {r["src_line"]: r for r in read_delimited(spark, path).collect()}
    assert rows[2]["PRODUTO_DESCRICAO"] == 'Cha "Marca"'
    assert rows[3]["PRODUTO_DESCRICAO"] == 'Bolo A/B"MARCA' and rows[3]["UNIDADE"] == "1KG"
    assert rows[4]["PRODUTO_DESCRICAO"] is None and rows[4]["UNIDADE"] == "  2LT "
    assert rows[5]["PRODUTO_DESCRICAO"] == '"Aberto' and rows[5]["UNIDADE"] == "1UN"
    assert {r["src_file"] for r in rows.values()} == {"produto.csv"}


def test_line_numbers_survive_file_splits(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "deliveries")
    os.makedirs(folder)
    for name, n in [("pesquisa_a_20190101.csv", 5000), ("pesquisa_b_20190108.csv", 3000)]:
        write_text(os.path.join(folder, name), ["K;V"] + [f"{i};{'x' * 40}" for i in range(n)])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        df = read_delimited(spark, folder)
        assert df.rdd.getNumPartitions() > 4
        bad = df.where(F.col("src_line") != F.col("K").cast("long") + 2).count()
        assert bad == 0 and df.count() == 8000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_write_then_read_round_trip(spark, scratch_dir):
    src = spark.createDataFrame([("01/07/2019", "a  b ", None), ("02/07/2019", 'x"y', "z")],
                                "DATA_PESQUISA string, A string, B string")
    out = os.path.join(scratch_dir, "period")
    write_delimited(src, out)
    back = read_delimited(spark, out, with_position=False)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in src.collect())


def test_scan_and_select_rename(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a", 10), (1, "a", 10), (2, "b", 20)], "k long, v string, w long")
    path = os.path.join(scratch_dir, "t")
    df.write.parquet(path)
    got = scan(spark, path, columns={"k": "key", "missing": "nothing", "v": "value"}, where="w >= 10",
               distinct=True)
    assert got.columns == ["key", "value"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, "a"), (2, "b")]
    assert select_rename(df, ["w", "k", "absent"]).columns == ["w", "k"]


def test_refresh_from_delimited_files_equals_refresh_from_tables(spark, data_dir, scratch_dir):
    from shelfstar.plans.survey import CATALOGUE_COLUMNS, SURVEY_COLUMNS
    from shelfstar.plans.warehouse import Warehouse
    from tests.helpers import spark_rows

    source = f"{data_dir}/sf0.001"
    survey = spark.read.parquet(f"{source}/survey_raw.parquet")
    catalogue = spark.read.parquet(f"{source}/catalogue_raw.parquet")
    write_delimited(survey.select(*SURVEY_COLUMNS), os.path.join(scratch_dir, "survey"))
    write_delimited(catalogue.orderBy("src_line").coalesce(1).select(*CATALOGUE_COLUMNS),
                    os.path.join(scratch_dir, "catalogue"))

    from_files = Warehouse(spark, os.path.join(scratch_dir, "wh_files"))
    from_files.refresh(read_delimited(spark, os.path.join(scratch_dir, "survey")),
                       read_delimited(spark, os.path.join(scratch_dir, "catalogue")).drop("src_file"))
    from_tables = Warehouse(spark, os.path.join(scratch_dir, "wh_tables"))
    from_tables.refresh(survey, catalogue)
    for name in ["d_bairro", "d_embalagem", "d_estabelecimento", "d_produto", "d_unidade_medida"]:
        assert spark_rows(from_files.read(name)) == spark_rows(from_tables.read(name)), name
    assert spark_rows(from_files.read("f_pesquisa").drop("dt_carga")) == \
        spark_rows(from_tables.read("f_pesquisa").drop("dt_carga"))


def test_blank_lines_count_and_markers_are_null(spark, scratch_dir):
    # Made-up lines with blanks, marker texts and a text that only begins like one.
    lines = ["", "K;V", "1;NA", "", "2;NATAL", " \t", "3;nan", "4;NULL ", "5;"] + [part for i in range(6, 900) for part in (f"{i};x", "")]
    write_text(os.path.join(scratch_dir, "a.csv"), lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        found = {r.K: r for r in read_delimited(spark, scratch_dir + "/a.csv", null_values=NULL_MARKERS).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(found) == 899
    assert [found[str(i)].V for i in range(1, 6)] == [None, "NATAL", None, "NULL ", None]
    assert all(lines[r.src_line - 1].split(";")[0] == key for key, r in found.items())


def test_a_short_line_stops_the_read_and_other_encodings_work(spark, scratch_dir):
    write_text(os.path.join(scratch_dir, "short.csv"), ["A;B", "1;2", "3"])
    with pytest.raises(Exception, match="line 3"):
        read_delimited(spark, scratch_dir + "/short.csv").collect()
    with open(os.path.join(scratch_dir, "latin.csv"), "w", encoding="ISO-8859-1") as fh:
        fh.write("A;B\nSÃO;é\n")
    assert [tuple(r) for r in read_delimited(spark, scratch_dir + "/latin.csv", encoding="ISO-8859-1").collect()] == [("latin.csv", 2, "SÃO", "é")]


def test_lines_are_numbered_without_shuffling_their_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "produto.csv")
    write_text(path, ["A;B", "1;x", "2;y"])
    plan = read_delimited(spark, path)._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan


def test_only_small_inputs_are_dealt_out_anew(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines.parquet")
    spark.range(100).coalesce(1).write.parquet(path)
    lines = spark.read.parquet(path)
    assert spread_input(lines, SPREAD_BYTES).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread_input(lines, SPREAD_BYTES + 1).rdd.getNumPartitions() == 1


def test_rows_written_by_folder_are_not_sorted(spark, scratch_dir, monkeypatch):
    # Spark sorts a task's rows by folder unless the task may keep several files open.
    setting, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []

    def watched(writer, *args, **kwargs):
        seen.append(int(spark.conf.get(setting)))
        return write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    before = spark.conf.get(setting)
    table = Table(spark, os.path.join(scratch_dir, "by_month"), StructType([StructField("n", LongType())]), partition_cols=("month",))
    rows = spark.range(240).select(F.col("id").alias("n"), F.format_string("m%03d", F.col("id") % 120).alias("month"))
    table.append(rows, "all")
    assert min(seen) > 0 and spark.conf.get(setting) == before
    assert sorted(r["n"] for r in table.read().collect()) == list(range(240))
    assert len(table.partition_values("month")) == 120
