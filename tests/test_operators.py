"""Operators on small hand-made frames: numbering, first row, filters, measures."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfstar.operators import analysis as an
from shelfstar.operators.dimension import first_per_key
from shelfstar.operators.numbering import number_rows
from shelfstar.plans import reports as rp


def test_number_rows_is_gap_free_and_independent_of_partitioning(spark):
    base = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("k"))
    for parts in (1, 3, 17):
        numbered = number_rows(base.repartition(parts), ["k"], "sk", start=11).collect()
        assert sorted(r["sk"] for r in numbered) == list(range(11, 1011))
        assert all(r["sk"] == r["k"] + 11 for r in numbered)


def test_number_rows_of_nothing(spark):
    empty = spark.createDataFrame([], "k long")
    assert number_rows(empty, ["k"], "sk").count() == 0


def test_first_per_key_keeps_the_earliest_line(spark):
    df = spark.createDataFrame([(5, "A", 2), (5, "B", 3), (6, "C", 9), (5, "Z", 7)], "code long, name string, line long")
    for parts in (1, 4):
        got = first_per_key(df.repartition(parts), ["code"], "line").orderBy("code").collect()
        assert [(r["code"], r["name"]) for r in got] == [(5, "A"), (6, "C")]


def test_exclude_members_keeps_null(spark):
    df = spark.createDataFrame([(1,), (43,), (None,)], "cd_bairro long")
    assert sorted(r[0] or 0 for r in an.exclude_members(df, "cd_bairro", [43]).collect()) == [0, 1]


def test_reference_mean_averages_the_daily_means(spark):
    star = spark.createDataFrame(
        [("P", dt.date(2019, 1, 1), Decimal("1.00")), ("P", dt.date(2019, 1, 1), Decimal("1.00")),
         ("P", dt.date(2019, 1, 1), Decimal("1.00")), ("P", dt.date(2019, 1, 2), Decimal("5.00"))],
        "ds_produto string, dt_referencia date, vl_preco_pesquisado decimal(12,2)")
    rows = rp.daily_price_trend(star).collect()
    assert {r["reference_avg"] for r in rows} == {3.0}
    flags = {r["nu_dia"]: (r["is_lowest"], r["is_highest"]) for r in rows}
    assert flags == {1: (True, False), 2: (False, True)}


def test_variety_merges_branches_of_one_company(spark):
    star = spark.createDataFrame(
        [("EMPRESA", "010001", 1), ("EMPRESA", "010001", 2), ("EMPRESA", "010002", 2), ("EMPRESA", "010002", 3),
         ("OUTRA", "020001", 1)],
        "ds_razao_social string, cd_estabelecimento string, cd_produto long")
    got = {r["ds_razao_social"]: (r["n_products"], r["position"]) for r in rp.product_variety_by_store(star).collect()}
    assert got == {"EMPRESA": (3, 1), "OUTRA": (1, 2)}
    got = {r[0]: r[1] for r in rp.product_variety_by_store(star, ["010002"]).collect()}
    assert got == {"EMPRESA": 2, "OUTRA": 1}


def test_price_extreme_mode_and_order(spark):
    star = spark.createDataFrame(
        [("A", "REDE 1", Decimal("3.00")), ("A", "REDE 1", Decimal("5.00")), ("A", "REDE 2", None), ("B", "REDE 1", Decimal("1.00"))],
        "ds_produto string, ds_rede string, vl_preco_pesquisado decimal(12,2)")
    high = [(r[0], r[1], r[2], r[3]) for r in rp.price_extreme_by_chain(star, 1).orderBy("position").collect()]
    assert high == [("B", "REDE 1", Decimal("1.00"), 1), ("A", "REDE 1", Decimal("5.00"), 2), ("A", "REDE 2", None, 3)]
    low = {(r[0], r[1]): r[2] for r in rp.price_extreme_by_chain(star, 2).collect()}
    assert low[("A", "REDE 1")] == Decimal("3.00")
    try:
        rp.price_extreme_by_chain(star, 3)
        raise AssertionError("mode 3 accepted")
    except ValueError:
        pass


def test_extreme_group_ties_go_to_the_smaller_key(spark):
    means = spark.createDataFrame([(2, "B", 1.0), (1, "Z", 1.0), (3, "C", 9.0), (4, "D", None)],
                                  "cd_bairro long, ds_bairro string, avg_price double")
    low = an.extreme_group(means, "avg_price", ["cd_bairro", "ds_bairro"], lowest=True).first()
    high = an.extreme_group(means, "avg_price", ["cd_bairro", "ds_bairro"], lowest=False).first()
    assert (low["cd_bairro"], high["cd_bairro"]) == (1, 3)


def test_stddev_from_exact_sums(spark):
    star = spark.createDataFrame(
        [(1, "P", Decimal("2.00")), (1, "P", Decimal("4.00")), (1, "P", Decimal("4.00")), (1, "P", Decimal("4.00")),
         (1, "P", Decimal("5.00")), (1, "P", Decimal("5.00")), (1, "P", Decimal("7.00")), (1, "P", Decimal("9.00")),
         (1, "P", None), (2, "Q", Decimal("1.00"))],
        "cd_produto long, ds_produto string, vl_preco_pesquisado decimal(12,2)")
    rows = {r["cd_produto"]: r for r in rp.price_dispersion_by_product(star).collect()}
    assert abs(rows[1]["stddev_price"] - 2.138089935299395) < 1e-12
    assert rows[1]["n_null"] == 1 and rows[1]["n_priced"] == 8
    assert rows[2]["stddev_price"] is None


def test_approx_counts_are_close(spark):
    star = spark.range(0, 20000).select((F.col("id") % 3).cast("string").alias("ds_razao_social"),
                                        (F.col("id") % 5000).alias("cd_produto"))
    approx = {r[0]: r[1] for r in rp.approx_product_variety_by_company(star).collect()}
    exact = {r[0]: r[1] for r in rp.product_variety_by_store(star).collect()}
    assert approx.keys() == exact.keys()
    for k in exact:
        assert abs(approx[k] - exact[k]) <= 0.15 * exact[k]


def test_price_index_matches_a_brute_force_computation(spark):
    import random

    import pandas as pd
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        product = rnd.choice([1, 2, 3, 4])
        hood = rnd.choice([10, 20, 30])
        price = None if i % 17 == 0 else Decimal(rnd.randint(100, 900) * product) / 100
        rows.append((hood, f"B{hood}", product, price))
    star = spark.createDataFrame(rows, "cd_bairro long, ds_bairro string, cd_produto long, "
                                       "vl_preco_pesquisado decimal(12,2)")
    got = {r["cd_bairro"]: (r["price_index"], r["n_priced"], r["n_products"])
           for r in rp.price_index_by_neighbourhood(star).collect()}
    frame = pd.DataFrame([r for r in rows if r[3] is not None], columns=["b", "n", "p", "price"])
    frame["price"] = frame["price"].astype(float)
    frame["ratio"] = frame["price"] / frame.groupby("p")["price"].transform("mean")
    for hood, group in frame.groupby("b"):
        index, n_priced, n_products = got[hood]
        assert abs(index - group["ratio"].mean()) < 1e-12
        assert (n_priced, n_products) == (len(group), group["p"].nunique())
