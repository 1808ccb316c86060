"""Comparisons for shoppers: prices per base unit, and baskets bought at two stores."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.functions import cleanse as cl
from shelfstar.operators import analysis as an
from shelfstar.operators.dimension import first_per_key
from shelfstar.plans.reports import PRICE, current_price_list

#: Pack units sold in multiples or parts of a base unit: (base unit, how many of it).
BASE_UNITS = {"GR": ("KG", 0.001), "ML": ("LT", 0.001), "DZ": ("UN", 12.0)}
#: A basket has two to the power of its size parts, each looked up once per store.
LARGEST_BASKET = 12


def pack_sizes(catalogue: DataFrame) -> DataFrame:
    """cd_produto, base_unit and quantity (in base units) of the pack on each code's first catalogue line."""
    unit = F.right(cl.strip_whitespace("UNIDADE"), F.lit(2))
    base, factor = unit, F.lit(1.0)
    for name, (base_name, amount) in BASE_UNITS.items():
        base = F.when(unit == name, base_name).otherwise(base)
        factor = F.when(unit == name, amount).otherwise(factor)
    lines = catalogue.select(F.col("src_line").cast("long").alias("src_line"), cl.integer_code("CODIGO_PRODUTO", "CODIGO_PRODUTO").alias("cd_produto"),
                             base.alias("base_unit"), (cl.pack_quantity("UNIDADE", "UNIDADE") * factor).alias("quantity"))
    return first_per_key(lines, ["cd_produto"], "src_line").drop("src_line")


def unit_price_by_product(star: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each catalogued product's mean price per base unit, and how many times the cheapest of its kind that is.

    A kind is a category and base unit.  An empty pack has no unit price, and
    nothing is compared with a price of zero.  Only one row per product
    reaches the join and the window."""
    means = star.where(F.col(PRICE).isNotNull() & (F.col("sk_produto") > 0)).groupBy(
        "cd_produto", "ds_produto", "ds_categoria").agg(an.mean_price())
    priced = means.join(pack_sizes(catalogue), "cd_produto").select(
        "cd_produto", "ds_produto", "ds_categoria", "base_unit", F.try_divide("avg_price", "quantity").alias("unit_price"))
    cheapest = F.min("unit_price").over(Window.partitionBy("ds_categoria", "base_unit"))
    return priced.withColumn("times_cheapest", F.try_divide("unit_price", cheapest))


def most_observed_products(star: DataFrame, k: int = 5) -> list[int]:
    """Codes of the ``k`` catalogued products with the most observations (ties: smaller code)."""
    counts = star.where(F.col("sk_produto") > 0).groupBy("cd_produto").count()
    return [row["cd_produto"] for row in counts.orderBy(F.desc("count"), "cd_produto").limit(k).collect()]


def cheapest_two_store_trip(star: DataFrame, basket: Sequence[int]) -> DataFrame:
    """Per city, the two stores that together sell a basket most cheaply, and the cost at the best single store.

    The best pair splits the basket: one store is the cheapest of the city for
    some part, the other for the rest.  So each store is priced once for every
    part of the basket, and the cheapest stores of a part meet those of its
    rest; stores are never paired with each other.  Two stores are kept per
    part, as one store may lead in both.  Ties go to the smallest stores.
    Cities whose stores don't sell the whole basket are left out."""
    items = sorted({int(code) for code in basket})
    if not 0 < len(items) <= LARGEST_BASKET:
        raise ValueError(f"basket must name 1 to {LARGEST_BASKET} products")
    whole = (1 << len(items)) - 1
    store = ["cd_rede", "cd_filial"]
    prices = current_price_list(star.where(F.col("cd_produto").isin(items))).groupBy(*store).agg(
        *[F.min(F.when(F.col("cd_produto") == code, F.col(PRICE))).alias(f"_price{i}") for i, code in enumerate(items)])
    # A part that holds a product without a price costs NULL.
    cost = reduce(lambda a, b: a + b, [F.when(F.col("part").bitwiseAND(1 << i) == 0, F.lit(0).cast("decimal(12,2)")).otherwise(F.col(f"_price{i}"))
                                       for i in range(len(items))]).cast("decimal(14,2)")
    parts = star.select("no_cidade", *store).distinct().join(prices, store, "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(whole)))).select("no_cidade", "part", cost.alias("cost"), F.struct(*store).alias("store"))
    place = F.row_number().over(Window.partitionBy("no_cidade", "part").orderBy("cost", "store"))
    leaders = parts.where(F.col("cost").isNotNull()).withColumn("place", place).where(F.col("place") <= 2).drop("place")
    rest = leaders.select("no_cidade", F.lit(whole).bitwiseXOR(F.col("part")).alias("part"), F.col("cost").alias("rest_cost"),
                          F.col("store").alias("other"))
    trip = F.struct((F.col("cost") + F.col("rest_cost")).cast("decimal(14,2)").alias("cost"), F.least("store", "other").alias("first"),
                    F.greatest("store", "other").alias("second"))
    best = leaders.join(rest, ["no_cidade", "part"]).groupBy("no_cidade").agg(
        F.min(F.when(F.col("store") != F.col("other"), trip)).alias("trip"),
        F.min(F.when(F.col("part") == whole, F.col("cost"))).alias("single_cost"))
    return best.where(F.col("trip").isNotNull()).select(
        "no_cidade", F.col("trip.first.cd_rede").alias("rede_1"), F.col("trip.first.cd_filial").alias("filial_1"),
        F.col("trip.second.cd_rede").alias("rede_2"), F.col("trip.second.cd_filial").alias("filial_2"),
        F.col("trip.cost").alias("trip_cost"), "single_cost")
