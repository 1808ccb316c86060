"""Monthly price index per category, chained over products that neighbouring months share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.functions import cleanse as cl
from shelfstar.operators.analysis import group_median
from shelfstar.plans import survey as sv

NO_CATEGORY = "Desconhecido"


def monthly_price_index(export: DataFrame, catalogue: DataFrame, factor: int = 10) -> DataFrame:
    """ds_categoria, month (its first day), n_products and price_index, 100 in the category's first month.

    Each later month moves the index by the geometric mean of the price changes
    of the products priced in it and in the calendar month before; without such
    products it stays.  Missing and zero prices, and those above ``factor``
    times their product's median, are left out.  Windows see one row per month
    of a product, and per month of a category."""
    prices = export.select(
        cl.integer_code("CODIGO_PRODUTO", "CODIGO_PRODUTO").alias("cd_produto"),
        F.trunc(cl.mixed_date("DATA_PESQUISA", "DATA_PESQUISA"), "month").alias("month"),
        cl.decimal_comma("PRECO_PESQUISADO", name="PRECO_PESQUISADO").alias("price"))
    usual = prices.join(group_median(prices, ["cd_produto"], "price"), "cd_produto").where(
        (F.col("price") > 0) & (F.col("price") <= factor * F.col("median")))
    means = usual.groupBy("cd_produto", "month").agg((F.sum("price").cast("double") / F.count("price")).alias("mean"))
    months = Window.partitionBy("cd_produto").orderBy("month")
    follows = F.lag("month").over(months) == F.add_months("month", -1)
    change = F.when(follows, F.log(F.col("mean") / F.lag("mean").over(months)))
    categories = sv.product_members(catalogue).select("cd_produto", "ds_categoria")
    changes = means.select("cd_produto", "month", change.alias("change")).join(categories, "cd_produto", "left").groupBy(
        F.coalesce("ds_categoria", F.lit(NO_CATEGORY)).alias("ds_categoria"), "month").agg(
        F.count("change").alias("n_products"), F.coalesce(F.avg("change"), F.lit(0.0)).alias("change"))
    so_far = F.sum("change").over(Window.partitionBy("ds_categoria").orderBy("month"))
    return changes.select("ds_categoria", "month", "n_products", (100 * F.exp(so_far)).alias("price_index"))
