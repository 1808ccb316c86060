"""Reports over the star snapshot.

Every report is a pure ``star -> DataFrame`` function.  Filters are
arguments; a filter left at ``None`` keeps every member.  Groups are formed
by labels as stored, so codes sharing a label merge and labels that differ
in case or spacing stay apart.  Mean prices are exact decimal sums over
counts, returned as doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.functions.cleanse import label_when_priced
from shelfstar.operators import analysis as an

PRICE = "vl_preco_pesquisado"
DEFAULT_CATEGORY = "HORTIFRUTIGRANJEIROS"  # fresh produce
HISTORY_ROWS_PER_PART = 500_000


def avg_price_by_category(star: DataFrame, categories: Sequence[str] | None = None,
                          products: Sequence[str] | None = None) -> DataFrame:
    rows = an.keep_members(an.keep_members(star, "ds_categoria", categories), "ds_produto", products)
    return an.group_average(rows, ["ds_categoria"])


def avg_price_by_neighbourhood_category(star: DataFrame, exclude_bairro: Sequence[int] | None = None,
                                        categories: Sequence[str] | None = None) -> DataFrame:
    rows = an.keep_members(an.exclude_members(star, "cd_bairro", exclude_bairro), "ds_categoria", categories)
    return an.group_average(rows, ["cd_bairro", "ds_bairro", "ds_categoria"])


def crosstab_neighbourhood_category(star: DataFrame, exclude_bairro: Sequence[int] | None = None,
                                    categories: Sequence[str] | None = None) -> DataFrame:
    """Mean price with neighbourhoods as rows and one column per category."""
    rows = an.keep_members(an.exclude_members(star, "cd_bairro", exclude_bairro), "ds_categoria", categories)
    return an.crosstab(rows, ["cd_bairro", "ds_bairro"], "ds_categoria", an.mean_price())


def price_extreme_by_chain(star: DataFrame, mode: int = 1, products: Sequence[str] | None = None) -> DataFrame:
    """Highest (mode 1) or lowest (mode 2) price per product and chain, ranked ascending."""
    agg = an.extreme(PRICE, mode)
    grouped = an.keep_members(star, "ds_produto", products).groupBy("ds_produto", "ds_rede") \
        .agg(agg.alias("price"))
    return an.rank_by(grouped, [F.col("price").asc_nulls_last(), "ds_produto", "ds_rede"])


def price_extreme_by_neighbourhood(star: DataFrame, mode: int = 1,
                                   products: Sequence[str] | None = None) -> DataFrame:
    agg = an.extreme(PRICE, mode)
    grouped = an.keep_members(star, "ds_produto", products).groupBy("ds_produto", "cd_bairro", "ds_bairro") \
        .agg(agg.alias("price"))
    return an.rank_by(grouped, [F.col("price").asc_nulls_last(), "ds_produto", "cd_bairro", "ds_bairro"])


def _price_trend(star: DataFrame, grain, products) -> DataFrame:
    rows = an.keep_members(star, "ds_produto", products)
    return _with_extremes(an.group_average(rows, ["ds_produto", grain]))


def _with_extremes(daily: DataFrame) -> DataFrame:
    return an.flag_extremes(an.reference_average(daily, "avg_price"), ["ds_produto"], "avg_price")


def daily_price_trend(star: DataFrame, products: Sequence[str] | None = None) -> DataFrame:
    """Mean price per product and day of month; months merge, unknown dates fall on day 1."""
    out = _price_trend(star, F.dayofmonth("dt_referencia").alias("nu_dia"), products)
    return out.select("ds_produto", "nu_dia", "avg_price", "reference_avg", "is_lowest", "is_highest")


def full_date_price_trend(star: DataFrame, products: Sequence[str] | None = None) -> DataFrame:
    out = _price_trend(star, F.col("dt_referencia"), products)
    return out.select("ds_produto", "dt_referencia", "avg_price", "reference_avg", "is_lowest", "is_highest")


def packaging_usage(star: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Distinct products (not observations) per packaging type."""
    rows = an.keep_members(star, "ds_categoria", categories)
    return an.group_count_distinct(rows, ["ds_embalagem", "ds_embalagem_sigla"], "cd_produto", "n_products")


def approx_packaging_usage(star: DataFrame) -> DataFrame:
    return an.group_approx_distinct(star, ["ds_embalagem", "ds_embalagem_sigla"], "cd_produto", "n_products")


def product_variety_by_store(star: DataFrame, exclude_stores: Sequence[str] | None = None) -> DataFrame:
    """Distinct products per owning company, branches merged, most varied first."""
    rows = an.exclude_members(star, "cd_estabelecimento", exclude_stores)
    counted = an.group_count_distinct(rows, ["ds_razao_social"], "cd_produto", "n_products")
    return an.rank_by(counted, [F.col("n_products").desc(), "ds_razao_social"])


def approx_product_variety_by_company(star: DataFrame) -> DataFrame:
    return an.group_approx_distinct(star, ["ds_razao_social"], "cd_produto", "n_products")


def _neighbourhood_means(star: DataFrame) -> DataFrame:
    return star.groupBy("cd_bairro", "ds_bairro").agg(an.mean_price(), F.count(F.lit(1)).alias("n_obs"))


def cheapest_dearest_neighbourhood(star: DataFrame) -> DataFrame:
    means = _neighbourhood_means(star).drop("n_obs")
    low = an.extreme_group(means, "avg_price", ["cd_bairro", "ds_bairro"], lowest=True)
    high = an.extreme_group(means, "avg_price", ["cd_bairro", "ds_bairro"], lowest=False)
    return low.select(F.lit("lowest").alias("extreme"), "*").unionByName(
        high.select(F.lit("highest").alias("extreme"), "*"))


def cheapest_neighbourhood_for_category(star: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    means = _neighbourhood_means(star.where(F.col("ds_categoria") == category)).drop("n_obs")
    return an.extreme_group(means, "avg_price", ["cd_bairro", "ds_bairro"], lowest=True)


def rank_neighbourhoods_by_avg_price(star: DataFrame) -> DataFrame:
    means = _neighbourhood_means(star).where(F.col("avg_price").isNotNull())
    return an.rank_by(means, ["avg_price", "cd_bairro", "ds_bairro"])


def price_index_by_neighbourhood(star: DataFrame) -> DataFrame:
    """Product-mix-adjusted price level of each neighbourhood.

    Every priced observation is divided by the mean price of its product
    over the whole star; a neighbourhood's index is the mean of those
    ratios, so 1.0 is the overall level and 1.1 means 10% dearer for the
    same products.  Unlike a plain mean price it does not favour places
    where cheap products happen to be surveyed more often.  Prices are added
    up per neighbourhood and product first; what follows joins these sums."""
    sums = star.where(F.col(PRICE).isNotNull()).groupBy("cd_bairro", "ds_bairro", "cd_produto").agg(
        F.sum(PRICE).alias("total"), F.count(PRICE).alias("n"))
    overall = sums.groupBy("cd_produto").agg((F.sum("total").cast("double") / F.sum("n")).alias("product_avg"))
    ratios = sums.join(overall, "cd_produto").withColumn("ratios", F.try_divide(F.col("total").cast("double"), F.col("product_avg")))
    priced = F.sum(F.when(F.col("ratios").isNotNull(), F.col("n")))
    return ratios.groupBy("cd_bairro", "ds_bairro").agg(
        (F.sum("ratios") / priced).alias("price_index"), F.sum("n").alias("n_priced"), F.count(F.lit(1)).alias("n_products"))


def search_products_by_name(star: DataFrame, products: DataFrame, pattern: str = "arroz") -> DataFrame:
    """Catalogued products whose description contains ``pattern`` (any case)."""
    members = products.where((F.col("sk_produto") > 0) & an.contains_text("ds_produto", pattern)) \
        .select("cd_produto", "ds_produto", "ds_categoria")
    stats = star.groupBy("cd_produto").agg(F.count(F.lit(1)).alias("n_obs"), an.mean_price())
    return members.join(stats, "cd_produto", "left").select(
        "cd_produto", "ds_produto", "ds_categoria", F.coalesce("n_obs", F.lit(0)).cast("long").alias("n_obs"),
        "avg_price")


def filter_domain_values(star: DataFrame, field: str = "ds_produto",
                         categories: Sequence[str] | None = (DEFAULT_CATEGORY,)) -> DataFrame:
    """Values a filter on ``field`` offers, given the other active filters."""
    if dict(star.dtypes).get(field) != "string":
        raise ValueError(f"{field} is not a text column of the star")
    rows = an.keep_members(star, "ds_categoria", categories if categories else None)
    return rows.select(F.col(field).alias("value")).distinct()


def filter_star_by_predicate(star: DataFrame, predicate: str = "vl_preco_pesquisado > 100") -> DataFrame:
    """Star rows for which a SQL boolean condition is true."""
    return star.where(F.expr(predicate))


def chain_label_when_priced(star: DataFrame) -> DataFrame:
    return star.select("dt_pesquisa", "cd_produto", "cd_estabelecimento", PRICE,
                       label_when_priced(PRICE, "ds_rede").alias("label"))


def avg_price_by_month_category(star: DataFrame) -> DataFrame:
    return an.group_average(star, ["dt_ano", "dt_mes", "ds_categoria"])


def avg_price_by_season_category(star: DataFrame) -> DataFrame:
    return an.group_average(star, ["ds_estacao", "ds_categoria"])


def avg_price_by_weekday(star: DataFrame) -> DataFrame:
    return an.group_average(star, ["nu_dia_da_semana", "ds_dia_da_semana"])


def avg_price_by_chain(star: DataFrame) -> DataFrame:
    return an.group_average(star, ["ds_rede"])


def avg_price_by_city(star: DataFrame) -> DataFrame:
    return an.group_average(star, ["no_cidade"])


def avg_price_by_product_city(star: DataFrame) -> DataFrame:
    return star.groupBy("cd_produto", "ds_produto", "no_cidade").agg(
        an.mean_price(), F.count(F.lit(1)).alias("n_obs"))


def cheapest_store_per_product(star: DataFrame) -> DataFrame:
    """Per product, the store with the lowest mean price (ties: smallest store code)."""
    # A product and a store have one label each in the star, so one aggregate carries them along.
    pairs = star.groupBy("cd_produto", "ds_produto", "cd_estabelecimento", "ds_rede").agg(an.mean_price()) \
        .where(F.col("avg_price").isNotNull())
    best = pairs.groupBy("cd_produto", "ds_produto").agg(
        F.min_by(F.struct("cd_estabelecimento", "ds_rede", "avg_price"), F.struct("avg_price", "cd_estabelecimento")).alias("b"),
        F.count(F.lit(1)).alias("n_stores"))
    return best.select("cd_produto", "ds_produto", "b.cd_estabelecimento", "b.ds_rede", "b.avg_price", F.col("n_stores").cast("long"))


def price_dispersion_by_product(star: DataFrame) -> DataFrame:
    """Count, range, mean and sample standard deviation of prices per product.

    The variance comes from exact integer sums of cents and squared cents,
    so it does not depend on row order or partitioning."""
    cents = (F.col(PRICE) * 100).cast("decimal(38,0)")
    n = F.count(PRICE)
    s1, s2 = F.sum(cents), F.sum(cents * cents)
    numerator = n.cast("decimal(38,0)") * s2 - s1 * s1
    stddev = F.when(n >= 2, F.sqrt(numerator.cast("double") / (n.cast("double") * (n - 1).cast("double")))
                    / F.lit(100.0))
    return star.groupBy("cd_produto", "ds_produto").agg(
        n.alias("n_priced"),
        F.count_if(F.col(PRICE).isNull()).alias("n_null"),
        F.min(PRICE).alias("min_price"), F.max(PRICE).alias("max_price"),
        an.mean_price(), stddev.alias("stddev_price"))


def store_count_by_chain_neighbourhood(star: DataFrame) -> DataFrame:
    return star.groupBy("ds_rede", "cd_bairro", "ds_bairro").agg(
        F.count_distinct("cd_estabelecimento").alias("n_stores"), F.count(F.lit(1)).alias("n_obs"))


def monthly_price_change_by_product(star: DataFrame) -> DataFrame:
    """Mean price per product and month with the change from the previous surveyed month."""
    monthly = star.where((F.col("sk_data") > 0) & F.col(PRICE).isNotNull()) \
        .groupBy("cd_produto", "dt_ano", "dt_mes").agg(an.mean_price())
    w = Window.partitionBy("cd_produto").orderBy("dt_ano", "dt_mes")
    prev = F.lag("avg_price").over(w)
    out = monthly.select("*", prev.alias("prev_avg_price"))
    return out.select("cd_produto", "dt_ano", "dt_mes", "avg_price", "prev_avg_price",
                      F.try_divide(F.lit(100.0) * (F.col("avg_price") - F.col("prev_avg_price")),
                                   F.col("prev_avg_price")).alias("pct_change"))


def basket_cost_by_neighbourhood(star: DataFrame, basket: Sequence[int]) -> DataFrame:
    """Cost of a basket from mean prices, for neighbourhoods pricing every item."""
    items = sorted(set(int(b) for b in basket))
    if not items:
        raise ValueError("basket must name at least one product")
    per_item = star.where(F.col("cd_produto").isin(items) & F.col(PRICE).isNotNull()) \
        .groupBy("cd_bairro", "ds_bairro", "cd_produto") \
        .agg(an.mean_price(), F.count(F.lit(1)).alias("n"))
    per_place = per_item.groupBy("cd_bairro", "ds_bairro").agg(
        F.sum("avg_price").alias("basket_cost"), F.sum("n").alias("n_obs"),
        F.count(F.lit(1)).alias("n_items"))
    return per_place.where(F.col("n_items") == len(items)).select(
        "cd_bairro", "ds_bairro", "basket_cost", F.col("n_obs").cast("long"))


def product_survey_span(star: DataFrame) -> DataFrame:
    return star.groupBy("cd_produto").agg(
        F.min("dt_pesquisa").alias("first_date"), F.max("dt_pesquisa").alias("last_date"),
        F.count_distinct("dt_pesquisa").alias("n_days"),
        F.count_distinct("cd_estabelecimento").alias("n_stores"),
        F.count(F.lit(1)).alias("n_obs"))


def category_share_of_observations(star: DataFrame) -> DataFrame:
    counts = star.groupBy("ds_categoria").agg(F.count(F.lit(1)).alias("n_obs"))
    total = star.agg(F.count(F.lit(1))).scalar()
    return counts.select("ds_categoria", "n_obs", (F.col("n_obs") / total).cast("double").alias("share"))


def most_surveyed_products(star: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most observations (a top-k report)."""
    counts = star.groupBy("cd_produto", "ds_produto", "ds_categoria").agg(
        F.count(F.lit(1)).alias("n_obs"), an.mean_price())
    top = counts.orderBy(F.col("n_obs").desc(), "cd_produto").limit(k)
    w = Window.orderBy(F.col("n_obs").desc(), "cd_produto")
    return top.select(F.row_number().over(w).cast("int").alias("position"), "cd_produto", "ds_produto",
                      "ds_categoria", "n_obs", "avg_price")


def chain_price_spread_by_product(star: DataFrame) -> DataFrame:
    means = star.where(F.col(PRICE).isNotNull()).groupBy("cd_produto", "ds_rede").agg(an.mean_price())
    out = means.groupBy("cd_produto").agg(
        F.count(F.lit(1)).alias("n_chains"),
        F.min_by(F.struct("ds_rede", "avg_price"), F.struct("avg_price", "ds_rede")).alias("lo"),
        F.min_by(F.struct("ds_rede", "avg_price"), F.struct(-F.col("avg_price"), F.col("ds_rede"))).alias("hi"))
    return out.select("cd_produto", F.col("n_chains").cast("long"),
                      F.col("lo.ds_rede").alias("min_chain"), F.col("lo.avg_price").alias("min_avg"),
                      F.col("hi.ds_rede").alias("max_chain"), F.col("hi.avg_price").alias("max_avg"),
                      (F.col("hi.avg_price") - F.col("lo.avg_price")).alias("spread"))


def current_price_list(star: DataFrame) -> DataFrame:
    """The latest price of every catalogued product at every store, the lowest if its day has several, and its age.

    A later visit without a price hides nothing."""
    newest = star.agg(F.max("dt_pesquisa").alias("_newest"))
    # The later day is the larger, then the lower price.
    latest = F.max(F.struct("dt_pesquisa", (-F.col(PRICE)).alias("low"))).alias("latest")
    prices = star.where(F.col(PRICE).isNotNull() & (F.col("sk_produto") > 0)).groupBy(
        "cd_rede", "cd_filial", "cd_produto", "ds_produto", "ds_rede").agg(latest)
    return prices.crossJoin(F.broadcast(newest)).select(
        "cd_rede", "cd_filial", "cd_produto", "ds_produto", "ds_rede", "latest.dt_pesquisa",
        (-F.col("latest.low")).cast("decimal(12,2)").alias(PRICE), F.date_diff("_newest", "latest.dt_pesquisa").alias("days_old"))


def price_history(star: DataFrame) -> DataFrame:
    """For each catalogued product at each store, the periods in which its surveyed price stayed the same.

    A day with several prices counts with its lowest; the last period is open.
    The prices are dealt out once, in parts whose size does not grow with the star."""
    parts = max(star.sparkSession.sparkContext.defaultParallelism, star.count() // HISTORY_ROWS_PER_PART)
    prices = star.where(F.col(PRICE).isNotNull() & (F.col("sk_produto") > 0)).select("cd_rede", "cd_filial", "cd_produto", "dt_pesquisa", PRICE)
    days = prices.repartition(parts, "cd_rede", "cd_filial", "cd_produto").groupBy(
        "cd_rede", "cd_filial", "cd_produto", "dt_pesquisa").agg(F.min(PRICE).alias(PRICE))
    own = Window.partitionBy("cd_rede", "cd_filial", "cd_produto").orderBy("dt_pesquisa")
    changed = F.when(F.lag(PRICE).over(own) == F.col(PRICE), 0).otherwise(1)
    periods = days.withColumn("_changed", changed).withColumn("_period", F.sum("_changed").over(own)).groupBy(
        "cd_rede", "cd_filial", "cd_produto", "_period", PRICE).agg(F.min("dt_pesquisa").alias("valid_from"), F.count(F.lit(1)).alias("n_dates"))
    following = Window.partitionBy("cd_rede", "cd_filial", "cd_produto").orderBy("valid_from")
    return periods.select("cd_rede", "cd_filial", "cd_produto", "valid_from", F.date_sub(F.lead("valid_from").over(following), 1).alias("valid_to"),
                          PRICE, "n_dates")


def column_profile(star: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Rows, NULLs (exact) and distinct values (estimated) per column, in one pass.

    Each row is unpivoted into (column, 64-bit hash of the value) pairs and
    one HyperLogLog++ sketch is kept per column name: a keyed partial
    aggregate whose shuffle is one small sketch per column and task."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias("value_hash"))
        for c in star.columns]))
    cells = star.select(pairs.alias("p")).select("p.column_name", "p.value_hash")
    return cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value_hash").isNull()).alias("n_null"),
        F.approx_count_distinct("value_hash", rsd).alias("approx_distinct"))


def report_bundle(star: DataFrame, categories: Sequence[str] | None = None,
                  products: Sequence[str] | None = None, exclude_bairro: Sequence[int] | None = None,
                  bundle_categories: Sequence[str] | None = None,
                  exclude_stores: Sequence[str] | None = None, mode: int = 1) -> dict[str, DataFrame]:
    """A dashboard's reports over one star snapshot.

    Panel 1 holds the category means, packaging usage and product variety;
    its category and product filters reach the category means only.  Panel 2
    holds the neighbourhood-category means, chain extremes and the daily
    trend; the chain extremes and the trend share one product filter.

    The star is read once: each row counts towards the reports whose filters
    it passes, and the reports are made from the sums, which are stored."""
    def among(column: str, members: Sequence | None) -> Column:
        return F.lit(True) if members is None else F.col(column).isin(list(members))

    def not_among(column: str, members: Sequence | None) -> Column:
        return ~F.coalesce(F.col(column).isin(list(members)), F.lit(False)) if members else F.lit(True)

    sums = an.grouped_together(star.withColumn("nu_dia", F.dayofmonth("dt_referencia")), {
        "avg_price_by_category": (among("ds_categoria", categories) & among("ds_produto", products), ["ds_categoria"]),
        "packaging_usage": (F.lit(True), ["ds_embalagem", "ds_embalagem_sigla", "cd_produto"]),
        "product_variety_by_store": (not_among("cd_estabelecimento", exclude_stores), ["ds_razao_social", "cd_produto"]),
        "avg_price_by_neighbourhood_category": (
            not_among("cd_bairro", exclude_bairro) & among("ds_categoria", bundle_categories), ["cd_bairro", "ds_bairro", "ds_categoria"]),
        "price_extreme_by_chain": (among("ds_produto", products), ["ds_produto", "ds_rede"]),
        "daily_price_trend": (among("ds_produto", products), ["ds_produto", "nu_dia"]),
    }, {"total": F.sum(PRICE), "priced": F.count(PRICE), PRICE: an.extreme(PRICE, mode)}, PRICE)
    mean = (F.col("total").cast("double") / F.col("priced")).alias("avg_price")
    trend = _with_extremes(sums["daily_price_trend"].select("ds_produto", "nu_dia", mean))
    return {
        "avg_price_by_category": sums["avg_price_by_category"].select("ds_categoria", mean),
        "packaging_usage": packaging_usage(sums["packaging_usage"]),
        "product_variety_by_store": product_variety_by_store(sums["product_variety_by_store"]),
        "avg_price_by_neighbourhood_category": sums["avg_price_by_neighbourhood_category"].select(
            "cd_bairro", "ds_bairro", "ds_categoria", mean),
        "price_extreme_by_chain": price_extreme_by_chain(sums["price_extreme_by_chain"], mode),
        "daily_price_trend": trend.select("ds_produto", "nu_dia", "avg_price", "reference_avg", "is_lowest", "is_highest"),
    }


BUNDLE_PANELS = {"avg_price_by_category": 1, "packaging_usage": 1, "product_variety_by_store": 1,
                 "avg_price_by_neighbourhood_category": 2, "price_extreme_by_chain": 2,
                 "daily_price_trend": 2}


def report_bundle_rows(bundle: dict[str, DataFrame]) -> DataFrame:
    """All reports of a bundle in one frame: panel, report and each row as JSON."""
    out = None
    for name, df in bundle.items():
        part = df.select(F.lit(BUNDLE_PANELS.get(name, 0)).alias("panel"), F.lit(name).alias("report"),
                         F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out
