"""Warehouse invariants on a real refresh, and independence from partitioning."""

from pyspark.sql import functions as F

from shelfstar.jobs import common
from shelfstar.plans import quality as qa
from shelfstar.plans import survey as sv
from tests.helpers import spark_rows


def test_keys_sentinels_and_foreign_keys(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    wh = common.refreshed_warehouse(spark, source)
    for spec in sv.DIMENSIONS:
        keys = sorted(r[0] for r in wh.read(spec.name).select(spec.key).collect())
        positive = [k for k in keys if k > 0]
        assert [k for k in keys if k < 0] == [-3, -2, -1], spec.name
        assert positive == list(range(1, len(positive) + 1)), spec.name
    audit = {(r[0], r[1], r[2]): r[3] for r in
             qa.audit_constraints({n: wh.read(n) for n in [s.name for s in sv.DIMENSIONS] + ["f_pesquisa"]})
             .collect()}
    assert all(v == 0 for (t, rule, c), v in audit.items() if rule in ("primary_key", "foreign_key"))
    staged = common.read_source(spark, source, "survey_raw").count()
    assert wh.read("f_pesquisa").count() == staged


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            wh = common.refresh_from(spark, source)
            results.append({name: spark_rows(wh.read(name).drop("dt_carga") if name == "f_pesquisa"
                                             else wh.read(name))
                            for name in ["d_bairro", "d_estabelecimento", "d_produto", "f_pesquisa"]})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]


def test_fact_month_layout_and_watermark(spark, data_dir):
    wh = common.refreshed_warehouse(spark, f"{data_dir}/sf0.001")
    months = wh.table("f_pesquisa").partition_values("month")
    assert months == sorted(months) and len(months) >= 12
    latest = wh.read("f_pesquisa").agg(F.max("dt_pesquisa")).first()[0]
    assert wh.high_watermark() == latest
