"""Calendar expressions: a day spine and the derived calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Weekday names, Monday (0) to Sunday (6).
WEEKDAY_NAMES = ["Segunda-Feira", "Terça-Feira", "Quarta-Feira", "Quinta-Feira",
                 "Sexta-Feira", "Sábado", "Domingo"]

# Southern-hemisphere seasons by day of year, without a leap-year shift:
# days 80-171 autumn, 172-263 winter, 264-354 spring, all other days summer.
AUTUMN = (80, 171, "Outono")
WINTER = (172, 263, "Inverno")
SPRING = (264, 354, "Primavera")
SUMMER = "Verão"


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "dt_referencia") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    n_days = (end - start).days + 1
    if n_days < 0:
        raise ValueError("calendar end is before its start")
    return spark.range(0, n_days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def season_label(day_of_year) -> Column:
    d = F.col(day_of_year) if isinstance(day_of_year, str) else day_of_year
    expr = F.lit(SUMMER)
    for lo, hi, label in (SPRING, WINTER, AUTUMN):
        expr = F.when(d.between(lo, hi), F.lit(label)).otherwise(expr)
    return expr


def weekday_number(date) -> Column:
    """Monday = 0 to Sunday = 6."""
    d = F.col(date) if isinstance(date, str) else date
    return F.weekday(d)


def weekday_label(weekday) -> Column:
    w = F.col(weekday) if isinstance(weekday, str) else weekday
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), w + 1)


def calendar_attributes(date: str = "dt_referencia") -> list[Column]:
    """Year, quarter, month, day, day of year, season, ISO week and weekday."""
    d = F.col(date)
    return [
        F.year(d).alias("dt_ano"),
        F.quarter(d).alias("dt_trimestre"),
        F.month(d).alias("dt_mes"),
        F.dayofmonth(d).alias("dt_dia"),
        F.dayofyear(d).alias("nu_dia_do_ano"),
        season_label(F.dayofyear(d)).alias("ds_estacao"),
        F.weekofyear(d).alias("nu_semana"),
        weekday_number(d).alias("nu_dia_da_semana"),
        weekday_label(weekday_number(d)).alias("ds_dia_da_semana"),
    ]


def week_start(date) -> Column:
    """The Monday on or before a date."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_sub(d, F.weekday(d))
