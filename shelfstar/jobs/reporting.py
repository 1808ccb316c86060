"""Report jobs: each reads the session's star snapshot for a source folder.

The star is built once per session and source (refresh, then join), and
each report is a pure function of it from :mod:`shelfstar.plans.reports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstar.jobs.common import CATALOGUE, read_source, refreshed_warehouse, star
from shelfstar.plans import price_levels, shopping
from shelfstar.plans import reports as rp


def avg_price_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price per product category (first business question)."""
    return rp.avg_price_by_category(star(spark, source_dir))


def avg_price_by_neighbourhood_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price per neighbourhood and category."""
    return rp.avg_price_by_neighbourhood_category(star(spark, source_dir))


def crosstab_neighbourhood_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price, neighbourhoods by category, one column per category."""
    return rp.crosstab_neighbourhood_category(star(spark, source_dir))


def price_extreme_by_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest price of each product at each chain, ranked ascending."""
    return rp.price_extreme_by_chain(star(spark, source_dir))


def price_extreme_by_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest price of each product in each neighbourhood, ranked ascending."""
    return rp.price_extreme_by_neighbourhood(star(spark, source_dir))


def daily_price_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price per product and day of month, with reference mean and extremes."""
    return rp.daily_price_trend(star(spark, source_dir))


def full_date_price_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price per product and date, with reference mean and extremes."""
    return rp.full_date_price_trend(star(spark, source_dir))


def packaging_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct products per packaging type."""
    return rp.packaging_usage(star(spark, source_dir))


def approx_packaging_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct products per packaging type."""
    return rp.approx_packaging_usage(star(spark, source_dir))


def product_variety_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct products per owning company, most varied first."""
    return rp.product_variety_by_store(star(spark, source_dir))


def approx_product_variety_by_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct products per owning company."""
    return rp.approx_product_variety_by_company(star(spark, source_dir))


def cheapest_dearest_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Neighbourhoods with the lowest and highest mean price (second business question)."""
    return rp.cheapest_dearest_neighbourhood(star(spark, source_dir))


def cheapest_neighbourhood_for_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cheapest neighbourhood for fresh produce (third business question)."""
    return rp.cheapest_neighbourhood_for_category(star(spark, source_dir))


def rank_neighbourhoods_by_avg_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """All neighbourhoods from cheapest to dearest."""
    return rp.rank_neighbourhoods_by_avg_price(star(spark, source_dir))


def filter_domain_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values the product filter offers when fresh produce is selected."""
    return rp.filter_domain_values(star(spark, source_dir))


def filter_star_by_predicate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star rows priced above 100."""
    return rp.filter_star_by_predicate(star(spark, source_dir))


def chain_label_when_priced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each observation labelled with its chain only when priced."""
    return rp.chain_label_when_priced(star(spark, source_dir))


def avg_price_by_month_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price per calendar month and category."""
    return rp.avg_price_by_month_category(star(spark, source_dir))


def avg_price_by_season_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price per season and category."""
    return rp.avg_price_by_season_category(star(spark, source_dir))


def avg_price_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price per weekday of the survey date."""
    return rp.avg_price_by_weekday(star(spark, source_dir))


def avg_price_by_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price per chain name."""
    return rp.avg_price_by_chain(star(spark, source_dir))


def avg_price_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price per city."""
    return rp.avg_price_by_city(star(spark, source_dir))


def avg_price_by_product_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price of each product in each city."""
    return rp.avg_price_by_product_city(star(spark, source_dir))


def cheapest_store_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store with the lowest mean price for each product."""
    return rp.cheapest_store_per_product(star(spark, source_dir))


def price_dispersion_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, range, mean and standard deviation of prices per product."""
    return rp.price_dispersion_by_product(star(spark, source_dir))


def store_count_by_chain_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surveyed stores of each chain in each neighbourhood."""
    return rp.store_count_by_chain_neighbourhood(star(spark, source_dir))


def monthly_price_change_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mean price per product and change from the previous month."""
    return rp.monthly_price_change_by_product(star(spark, source_dir))


def product_survey_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last survey date, days and stores per product."""
    return rp.product_survey_span(star(spark, source_dir))


def category_share_of_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations and share per category."""
    return rp.category_share_of_observations(star(spark, source_dir))


def most_surveyed_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most surveyed products."""
    return rp.most_surveyed_products(star(spark, source_dir))


def chain_price_spread_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cheapest and dearest chain per product and the gap."""
    return rp.chain_price_spread_by_product(star(spark, source_dir))


def price_index_by_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product-mix-adjusted price index of each neighbourhood (1.0 = overall level)."""
    return rp.price_index_by_neighbourhood(star(spark, source_dir))


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and estimated distinct values per star column."""
    return rp.column_profile(star(spark, source_dir))


def search_products_by_name(spark: SparkSession, source_dir: str, pattern: str = "arroz") -> DataFrame:
    """Catalogued products whose description contains a text, with observations and mean price."""
    return rp.search_products_by_name(star(spark, source_dir),
                                      refreshed_warehouse(spark, source_dir).read("d_produto"), pattern)


def basket_cost_by_neighbourhood(spark: SparkSession, source_dir: str, basket=None) -> DataFrame:
    """Cost of a basket per neighbourhood.

    Without a basket, the five most observed catalogued products form it."""
    st = star(spark, source_dir)
    return rp.basket_cost_by_neighbourhood(st, shopping.most_observed_products(st) if basket is None else basket)


def report_bundle(spark: SparkSession, source_dir: str) -> DataFrame:
    """A dashboard's six reports over one star snapshot, as (panel, report, row)."""
    return rp.report_bundle_rows(rp.report_bundle(star(spark, source_dir)))


def current_price_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest surveyed price of every catalogued product at every store."""
    return rp.current_price_list(star(spark, source_dir))


def price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The periods of equal prices of every catalogued product at every store."""
    return rp.price_history(star(spark, source_dir))


def unit_price_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price per kilogram, litre or piece of every catalogued product."""
    return shopping.unit_price_by_product(star(spark, source_dir), read_source(spark, source_dir, CATALOGUE))


def cheapest_two_store_trip(spark: SparkSession, source_dir: str, basket=None) -> DataFrame:
    """Per city, the two stores where a basket (by default the five most observed products) costs least."""
    st = star(spark, source_dir)
    return shopping.cheapest_two_store_trip(st, shopping.most_observed_products(st) if basket is None else basket)


def store_price_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """How dear each store is for the same products, 100 being usual."""
    return price_levels.store_price_levels(star(spark, source_dir))
