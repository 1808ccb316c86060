"""Physical plans stay JVM-side and keep the fact unshuffled where it matters."""

import re

import pytest
from pyspark.sql import functions as F

from shelfstar.jobs import common, reporting
from shelfstar.plans import survey as sv
from tests.survey_rows import survey_frame, survey_line

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ["avg_price_by_category", "price_extreme_by_chain", "daily_price_trend",
                                  "product_variety_by_store", "cheapest_store_per_product",
                                  "approx_column_profile", "monthly_price_change_by_product"])
def test_reports_have_no_python_nodes(spark, data_dir, capsys, name):
    text = plan_text(getattr(reporting, name)(spark, f"{data_dir}/sf0.001"), capsys)
    assert not any(node in text for node in PYTHON_NODES), name


def test_fact_lookups_broadcast_and_never_shuffle_the_facts(spark, data_dir, capsys):
    wh = common.refreshed_warehouse(spark, f"{data_dir}/sf0.001")
    typed = sv.typed_observations(wh.read("stg_survey"))
    text = plan_text(wh.resolve_keys(typed), capsys)
    assert text.count("BroadcastHashJoin") >= 6
    assert "SortMergeJoin" not in text
    # Every exchange in the plan sits under a broadcast (dimension side), none on the facts.
    physical = text.split("\n\n")[0]
    top = physical.split("BroadcastExchange")[0]
    assert "Exchange" not in top


def test_report_filters_reach_the_scan(spark, data_dir, capsys):
    star = common.star(spark, f"{data_dir}/sf0.001")
    text = plan_text(star.where(F.col("ds_categoria") == "HORTIFRUTIGRANJEIROS")
                     .groupBy("ds_categoria").agg(F.sum("vl_preco_pesquisado")), capsys)
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", text).group(1)
    assert "ds_categoria" in pushed
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert schema.count(":") == 2


def test_member_texts_are_cleansed_once(spark, capsys, scratch_dir):
    # Made-up lines: the first two write the same code in two ways.
    path = scratch_dir + "/lines"
    survey_frame(spark, [survey_line(src_line=2, CODIGO_BAIRRO="7"), survey_line(src_line=3, CODIGO_BAIRRO="7.0"), survey_line(src_line=4, CODIGO_BAIRRO="8")]) \
        .write.parquet(path)
    lines = spark.read.parquet(path)
    members = sv.members_by(lines, "d_bairro", F.col("src_file"))
    assert sorted(r.cd_bairro for r in members.collect()) == [7, 8]
    # What is cleansed are the stored texts, not the lines.
    assert "Scan ExistingRDD" in plan_text(members, capsys)
