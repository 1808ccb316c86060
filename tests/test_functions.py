"""Column expressions on small hand-made values, including malformed ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfstar.functions import calendar as cal
from shelfstar.functions import cleanse as cl


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def fails(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    with pytest.raises(Exception):
        df.select(expr(F.col("v"))).collect()


def test_integer_code(spark):
    assert one_col(spark, ["43", "43.0", "-3"], cl.integer_code) == [43, 43, -3]
    fails(spark, [None], cl.integer_code)
    fails(spark, ["S/N"], cl.integer_code)
    fails(spark, ["12.5"], cl.integer_code)


def test_day_first_date(spark):
    assert one_col(spark, ["01/07/2019", "1/7/2019"], cl.day_first_date) == [dt.date(2019, 7, 1)] * 2
    fails(spark, ["31/02/2019"], cl.day_first_date)
    fails(spark, ["2019-07-01"], cl.day_first_date)


def test_mixed_date(spark):
    got = one_col(spark, ["05/01/2019", "2019-01-05", "05/01/2019 00:00:00"], cl.mixed_date)
    assert got == [dt.date(2019, 1, 5)] * 3
    fails(spark, ["31/02/2019"], cl.mixed_date)


def test_decimal_comma(spark):
    got = one_col(spark, ["3,49", "10", None, "10,5"], cl.decimal_comma)
    assert [None if v is None else str(v) for v in got] == ["3.49", "10.00", None, "10.50"]
    fails(spark, ["1.234,56"], cl.decimal_comma)


def test_clean_spacing_replaces_blocks_of_six_left_to_right(spark):
    values = ["a" + " " * n + "b" for n in (5, 6, 7, 12)]
    got = one_col(spark, values, cl.clean_spacing)
    assert got == ["a" + " " * n + "b" for n in (5, 1, 2, 2)]


def test_pad_and_combine_codes(spark):
    df = spark.createDataFrame([(3, 12), (123, 4)], "r long, f long")
    got = [r[0] for r in df.select(F.concat(cl.pad_code(F.col("r"), 2), cl.pad_code(F.col("f"), 4))).collect()]
    assert got == ["030012", "1230004"]
    assert one_col(spark, [12345], lambda c: cl.pad_code(c, 4), "long") == ["12345"]


def test_clean_phone_strips_only_a_trailing_dot_zero(spark):
    assert one_col(spark, ["4130201000.0", "30001020", None, "30.05"], cl.clean_phone) == \
        ["4130201000", "30001020", None, "30.05"]


def test_pack_quantity(spark):
    assert one_col(spark, ["500GR", " 1KG ", "\t1.5LT"], cl.pack_quantity) == [500.0, 1.0, 1.5]
    fails(spark, ["KG"], cl.pack_quantity)


def test_default_labels(spark):
    from shelfstar.plans.survey import city_name, neighbourhood_name
    df = spark.createDataFrame([(None, None)], "b string, c string")
    row = df.select(neighbourhood_name("b"), city_name("c")).first()
    assert tuple(row) == ("Não informado", "CURITIBA")


def test_label_when_priced(spark):
    df = spark.createDataFrame([(1.0, "REDE A"), (None, "REDE B")], "p double, r string")
    assert [r[0] for r in df.select(cl.label_when_priced("p", "r")).collect()] == ["REDE A", ""]


def test_iso_week_and_weekday(spark):
    df = spark.createDataFrame([(dt.date(2019, 1, 1),), (dt.date(2019, 12, 30),)], "dt_referencia date")
    rows = df.select(*cal.calendar_attributes()).collect()
    assert [(r["nu_semana"], r["nu_dia_da_semana"], r["dt_ano"]) for r in rows] == [(1, 1, 2019), (1, 0, 2019)]
    assert rows[0]["ds_dia_da_semana"] == "Terça-Feira"


@pytest.mark.parametrize("day,expected", [
    ((2019, 3, 20), "Verão"), ((2019, 3, 21), "Outono"), ((2019, 6, 20), "Outono"), ((2019, 6, 21), "Inverno"),
    ((2019, 9, 20), "Inverno"), ((2019, 9, 21), "Primavera"), ((2019, 12, 20), "Primavera"),
    ((2019, 12, 21), "Verão"), ((2020, 3, 20), "Outono")])
def test_season_by_day_of_year(spark, day, expected):
    df = spark.createDataFrame([(dt.date(*day),)], "dt_referencia date")
    assert df.select(*cal.calendar_attributes()).first()["ds_estacao"] == expected


def test_date_spine_includes_both_ends(spark):
    spine = cal.date_spine(spark, dt.date(2019, 1, 1), dt.date(2019, 12, 31))
    assert spine.count() == 365
    assert spine.agg(F.min("dt_referencia"), F.max("dt_referencia")).first() == \
        (dt.date(2019, 1, 1), dt.date(2019, 12, 31))
