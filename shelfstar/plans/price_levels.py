"""Price levels of stores, fair to stores that were surveyed for different products.

The logarithm of each price is explained by one number for its product and one
for its store, fitted by least squares.  Given the products' numbers, a store's
number is the mean of what they leave over, so only the products' numbers are
solved for, by conjugate gradients.  There are no more of them than catalogue
lines, however many stores and observations there are; each step is one pass
over the stores, in which Spark adds up one total per product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.plans.reports import PRICE

#: Largest mean error left per product, in units of the logarithm.
TOLERANCE = 1e-11


def store_price_levels(star: DataFrame) -> DataFrame:
    """cd_rede, cd_filial, ds_rede, n_obs and price_level (100: as usual for the same products) of each store.

    Only catalogued products priced above zero count.  Stores that no chain of
    shared products links are not comparable: each linked group has its own 100."""
    store = ["cd_rede", "cd_filial", "ds_rede"]
    cells = star.where((F.col(PRICE) > 0) & (F.col("sk_produto") > 0)).groupBy(*store, "cd_produto").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log(F.col(PRICE).cast("double"))).alias("total"))
    # One entry per catalogued product at most, so a store's row stays small.
    stores = cells.groupBy(*store).agg(
        F.collect_list(F.struct("cd_produto", "n", "total")).alias("cells"), F.sum("n").alias("n_obs"),
        (F.sum("total") / F.sum("n")).alias("mean_log")).checkpoint()
    entries = stores.select(*store, "n_obs", "mean_log", F.inline("cells"))
    products = entries.groupBy("cd_produto").agg(
        F.sum("n").cast("double").alias("n"), F.sum(F.col("total") - F.col("n") * F.col("mean_log")).alias("excess")) \
        .orderBy("cd_produto").toPandas()
    codes = products["cd_produto"].to_numpy(dtype="int64")
    numbers = _product_numbers(stores, codes, products["n"].to_numpy(dtype="float64"), products["excess"].to_numpy(dtype="float64"))
    solved = stores.sparkSession.createDataFrame(
        list(zip(codes.tolist(), numbers.tolist(), _linked_groups(stores, codes).tolist())), "cd_produto long, number double, linked int")
    levels = entries.join(F.broadcast(solved), "cd_produto").groupBy(*store, "n_obs", "mean_log").agg(
        F.sum(F.col("n") * F.col("number")).alias("explained"), F.min("linked").alias("linked")) \
        .withColumn("level", F.col("mean_log") - F.col("explained") / F.col("n_obs"))
    # No more groups than products.
    usual = levels.groupBy("linked").agg((F.sum(F.col("n_obs") * F.col("level")) / F.sum("n_obs")).alias("usual"))
    return levels.join(F.broadcast(usual), "linked").select(*store, "n_obs", (100 * F.exp(F.col("level") - F.col("usual"))).alias("price_level"))


def _product_numbers(stores: DataFrame, codes: np.ndarray, n: np.ndarray, excess: np.ndarray) -> np.ndarray:
    """Least-squares numbers of the products, given each one's rows and its excess over its stores' means."""
    def store_means(store, product, rows, direction):
        means = np.bincount(store, rows * direction[product]) / np.bincount(store, rows)
        return rows * means[store]

    numbers, left = np.zeros(len(codes)), excess.copy()
    direction, size = left / n, left @ (left / n)
    for _ in range(10 * len(codes) + 10):
        if not len(codes) or np.abs(left / n).max() <= TOLERANCE:
            return numbers
        image = n * direction - _per_product(stores, codes, direction, store_means, np.add, 0.0)
        step = size / (direction @ image)
        numbers, left = numbers + step * direction, left - step * image
        previous, size = size, left @ (left / n)
        direction = left / n + size / previous * direction
    raise ArithmeticError("the price levels did not converge")


def _linked_groups(stores: DataFrame, codes: np.ndarray) -> np.ndarray:
    """For each product, the position of the first product that a chain of stores links it to."""
    def lowest_of_store(store, product, rows, labels):
        lowest = np.full(store[-1] + 1, np.inf)
        np.minimum.at(lowest, store, labels[product])
        return lowest[store]

    labels = np.arange(len(codes))
    while len(codes):
        lower = _per_product(stores, codes, labels.astype("float64"), lowest_of_store, np.minimum, np.inf).astype("int64")
        lower = lower[lower]
        if (lower == labels).all():
            break
        labels = lower
    return labels


def _per_product(stores: DataFrame, codes: np.ndarray, values: np.ndarray, of_cells, combine: np.ufunc, start: float) -> np.ndarray:
    """Combine, per product, what ``of_cells(store, product, rows, values)`` gives for each store's products."""
    def totals(batches):
        total = np.full(len(codes), start)
        for batch in batches:
            if len(batch):
                store = np.repeat(np.arange(len(batch)), batch["codes"].map(len))
                product = np.searchsorted(codes, np.concatenate(batch["codes"].to_list()))
                combine.at(total, product, of_cells(store, product, np.concatenate(batch["rows"].to_list()).astype("float64"), values))
        yield pd.DataFrame({"product": np.arange(len(codes)), "total": total})

    arrays = stores.select(F.col("cells.cd_produto").alias("codes"), F.col("cells.n").alias("rows"))
    merged = (F.sum if combine is np.add else F.min)("total").alias("total")
    rows = arrays.mapInPandas(totals, "product int, total double").groupBy("product").agg(merged).toPandas()
    return rows.sort_values("product")["total"].to_numpy()
