"""Jobs that stage, check and load the warehouse.

Each job takes a Spark session and the folder holding the raw tables
(``survey_raw``, ``survey_export``, ``catalogue_raw``) and returns a
DataFrame.  Jobs that load data build a new warehouse under the session's
workspace folder, so they never touch another run's tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.jobs.common import (source_state, CATALOGUE, EXPORT, SURVEY, fresh_warehouse, read_source,
                                   refresh_from, refreshed_warehouse)
from shelfstar.plans import incremental as inc
from shelfstar.plans import quality as qa
from shelfstar.plans import survey as sv
from shelfstar.plans.export import cut_period, write_period_file, read_period_file
from shelfstar.plans.price_index import monthly_price_index
from shelfstar.plans.warehouse import WAREHOUSE_TABLES, Warehouse
from shelfstar.sources.scan import scan
from shelfstar.sources.storage import Table
from shelfstar.workspace import CACHE, new_run_dir

FACT_WITHOUT_LOAD_TIME = [c for c in (f.name for f in sv.F_PESQUISA.fields) if c != "dt_carga"]
HALF_YEAR_SPLIT = "20190701"  # deliveries before this week form the first batch


# -- staging ------------------------------------------------------------------

def stage_survey_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage every delivered survey line as text, replacing the staging table."""
    wh = fresh_warehouse(spark, "staging")
    return wh.stage_survey(read_source(spark, source_dir, SURVEY))


def stage_catalogue_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the product catalogue as text with its line numbers."""
    wh = fresh_warehouse(spark, "staging")
    return wh.stage_catalogue(read_source(spark, source_dir, CATALOGUE))


def typed_survey_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every survey line typed: date, exact price, integer codes, cleansed labels."""
    return sv.typed_observations(read_source(spark, source_dir, SURVEY))


def typed_catalogue_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalogue line typed, flagged when it is the line kept for its code."""
    return sv.typed_catalogue(read_source(spark, source_dir, CATALOGUE))


def validate_staged_survey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the load's format rules per column and rule."""
    return qa.staged_survey_violations(read_source(spark, source_dir, SURVEY))


def distinct_staged_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey lines with full-row duplicates (twice-delivered files) removed."""
    return qa.distinct_lines(read_source(spark, source_dir, SURVEY))


def delivery_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file: copies, lines, repeats, dates, late lines, missing prices."""
    return qa.delivery_manifest(read_source(spark, source_dir, SURVEY))


def unknown_product_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surveyed product codes missing from the catalogue."""
    return qa.unknown_product_codes(read_source(spark, source_dir, SURVEY),
                                    read_source(spark, source_dir, CATALOGUE))


def catalogue_repeated_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue codes on several lines, with the line kept and the differences."""
    return qa.catalogue_repeated_codes(read_source(spark, source_dir, CATALOGUE))


def validate_export_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of each date text form in the raw export."""
    return qa.validate_export_dates(read_source(spark, source_dir, EXPORT))


def survey_coverage_by_week_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations, stores, products and neighbourhoods per survey week and city."""
    return qa.survey_coverage_by_week_city(read_source(spark, source_dir, SURVEY))


def pending_batch_extent(spark: SparkSession, source_dir: str,
                         watermark: dt.date = dt.date(2019, 6, 30)) -> DataFrame:
    """Date range and size of the staged rows the next fact load would take."""
    typed = sv.typed_observations(read_source(spark, source_dir, SURVEY))
    kept = typed.where(F.col("dt_pesquisa") > F.lit(watermark))
    return kept.agg(F.min("dt_pesquisa").alias("min_date"), F.max("dt_pesquisa").alias("max_date"),
                    F.count(F.lit(1)).alias("n_rows"))


def quarantine_mistyped_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey lines priced over ten times their product's median, set aside from a clean table of all others."""
    root = new_run_dir(spark, "prices")
    return qa.split_mistyped(read_source(spark, source_dir, SURVEY), Table(spark, root + "/quarantine", sv.MISTYPED_PRICES),
                             Table(spark, root + "/clean", sv.STAGED_SURVEY_SCHEMA))


# -- first loads of single dimensions ------------------------------------------

def _first_load(spark, source_dir, name) -> DataFrame:
    wh = fresh_warehouse(spark)
    staged = wh.stage_survey(read_source(spark, source_dir, SURVEY))
    catalogue = wh.stage_catalogue(read_source(spark, source_dir, CATALOGUE)) if name == "d_produto" else None
    members = {
        "d_bairro": lambda: sv.neighbourhood_members(staged),
        "d_embalagem": lambda: sv.packaging_members(staged),
        "d_unidade_medida": lambda: sv.unit_members(staged),
        "d_estabelecimento": lambda: sv.store_members(staged),
        "d_produto": lambda: sv.product_members(catalogue),
    }[name]()
    from shelfstar.operators.dimension import load_dimension
    spec = next(s for s in sv.DIMENSIONS if s.name == name)
    load_dimension(spark, wh.table(name), spec, members, "first")
    return wh.read(name)


def load_dim_neighbourhood(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the neighbourhood dimension."""
    return _first_load(spark, source_dir, "d_bairro")


def load_dim_packaging(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the packaging dimension."""
    return _first_load(spark, source_dir, "d_embalagem")


def load_dim_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the unit-of-measure dimension."""
    return _first_load(spark, source_dir, "d_unidade_medida")


def load_dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the store dimension."""
    return _first_load(spark, source_dir, "d_estabelecimento")


def load_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the product dimension from the catalogue."""
    return _first_load(spark, source_dir, "d_produto")


# -- full and incremental loads -----------------------------------------------

def load_fact_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table after one load onto freshly loaded dimensions."""
    return refreshed_warehouse(spark, source_dir).read("f_pesquisa")


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh from empty; row count of each warehouse table."""
    return refreshed_warehouse(spark, source_dir).table_counts()


def fact_high_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest loaded survey date of the refreshed warehouse."""
    wm = refreshed_warehouse(spark, source_dir).high_watermark()
    return spark.createDataFrame([(wm,)], "watermark date")


def materialize_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact joined to all six dimensions, stored as the reporting snapshot."""
    from shelfstar.jobs.common import star
    return star(spark, source_dir)


def audit_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the key, not-null, length and foreign-key rules."""
    wh = refreshed_warehouse(spark, source_dir)
    return qa.audit_constraints({name: wh.read(name) for name in
                                 [s.name for s in sv.DIMENSIONS] + ["f_pesquisa"]})


def dimension_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys that got more than one member on the first load."""
    wh = refreshed_warehouse(spark, source_dir)
    return qa.dimension_key_conflicts({s.name: wh.read(s.name) for s in sv.DIMENSIONS})


def dates_outside_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey dates loaded under the unknown date, with their observation counts."""
    fact = refreshed_warehouse(spark, source_dir).read("f_pesquisa")
    return fact.where(F.col("sk_data") == -3).groupBy("dt_pesquisa").agg(F.count(F.lit(1)).alias("n_obs"))


def _replayed(spark: SparkSession, source_dir: str) -> tuple[Warehouse, list]:
    def build():
        wh = fresh_warehouse(spark, "replay")
        logs = inc.replay_deliveries(wh, read_source(spark, source_dir, SURVEY),
                                     read_source(spark, source_dir, CATALOGUE))
        return wh, logs
    return CACHE.get_or_build(spark, ("replay", source_dir, *source_state(spark, source_dir)), build)


def replay_deliveries_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly deliveries loaded one batch at a time; one log row per batch."""
    _, logs = _replayed(spark, source_dir)
    return spark.createDataFrame([tuple(vars(log).values()) for log in logs], inc.BATCH_LOG_SCHEMA)


def incremental_neighbourhood_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The neighbourhood dimension after the weekly replay."""
    return inc.replay_dimension(fresh_warehouse(spark, "neighbourhoods"), read_source(spark, source_dir, SURVEY), sv.DIM_NEIGHBOURHOOD)


def incremental_store_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store dimension after the weekly replay."""
    return inc.replay_dimension(fresh_warehouse(spark, "stores"), read_source(spark, source_dir, SURVEY), sv.DIM_STORE)


def dimension_growth_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members each weekly batch adds to each dimension when the deliveries are loaded in turn."""
    return inc.growth_by_week(read_source(spark, source_dir, SURVEY), read_source(spark, source_dir, CATALOGUE))


def two_batch_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts the second half-year adds onto a warehouse holding the first."""
    lines = read_source(spark, source_dir, SURVEY)
    catalogue_lines = read_source(spark, source_dir, CATALOGUE)
    week = inc.delivery_week_label()
    wh = fresh_warehouse(spark, "two-batch")
    catalogue = wh.stage_catalogue(catalogue_lines)
    inc.load_batch(wh, lines.where(week < HALF_YEAR_SPLIT), catalogue, "first-half")
    _, second = inc.load_batch(wh, lines.where(week >= HALF_YEAR_SPLIT), catalogue, "second-half")
    return wh.batch_rows(second.published).select(*FACT_WITHOUT_LOAD_TIME)


def backfill_late_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows added for the lines that the weekly loads skipped because they were dated up to the watermark."""
    wh, _ = _replayed(spark, source_dir)
    lines = read_source(spark, source_dir, SURVEY)
    added = CACHE.get_or_build(spark, ("backfill", wh.root), lambda: wh.load_missing_lines(lines, "late"))
    return wh.batch_rows(added.published).select(*FACT_WITHOUT_LOAD_TIME)


def extend_calendar_and_repair_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table once the calendar covers all surveyed years and every fact has its day's key."""
    wh = refresh_from(spark, source_dir)
    wh.extend_calendar()
    wh.repair_dates()
    return wh.read("f_pesquisa").select(*FACT_WITHOUT_LOAD_TIME)


class _Stop(Exception):
    """Raised to stop a replay part-way, as a killed job would."""


def resume_interrupted_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """A replay stopped while publishing a mid-year batch, then restarted.

    The final fact table equals that of an uninterrupted replay."""
    lines = read_source(spark, source_dir, SURVEY)
    catalogue_lines = read_source(spark, source_dir, CATALOGUE)
    weeks = inc.delivery_weeks(lines)
    stop_week = weeks[len(weeks) // 2] if weeks else None
    root = new_run_dir(spark, "resume")

    def stop_in_fact_publish(table_root: str, label: str) -> None:
        if table_root.endswith("/f_pesquisa") and label == stop_week:
            raise _Stop(label)

    try:
        inc.replay_deliveries(Warehouse(spark, root, before_publish=stop_in_fact_publish), lines,
                              catalogue_lines)
    except _Stop:
        pass
    inc.replay_deliveries(Warehouse(spark, root), lines, catalogue_lines, resume=True)
    return Warehouse(spark, root).read("f_pesquisa").select(*FACT_WITHOUT_LOAD_TIME)


# -- period cut from the raw export ----------------------------------------------

PERIOD = (dt.date(2019, 7, 1), dt.date(2019, 7, 31))


def extract_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """July 2019 cut from the raw export, written as a day-first ;-delimited file."""
    path = new_run_dir(spark, "period") + "/survey_period"
    write_period_file(cut_period(read_source(spark, source_dir, EXPORT), *PERIOD), path)
    return read_period_file(spark, path, with_position=False)


def refresh_from_export_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cut July 2019 from the export, stage it as the survey file and refresh."""
    run = new_run_dir(spark, "export-refresh")
    path = run + "/survey_period"
    write_period_file(cut_period(read_source(spark, source_dir, EXPORT), *PERIOD), path)
    wh = Warehouse(spark, run + "/warehouse")
    wh.refresh(read_period_file(spark, path), read_source(spark, source_dir, CATALOGUE), label="period")
    return wh.table_counts()


# -- labels, storage and tables -------------------------------------------------------

def standardise_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each label's standard spelling; a second star that uses them is stored beside the first."""
    materialize_star(spark, source_dir)
    return refreshed_warehouse(spark, source_dir).materialize_standard_star(read_source(spark, source_dir, SURVEY))


def monthly_price_index_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly price index of each category over the whole export."""
    return monthly_price_index(read_source(spark, source_dir, EXPORT), read_source(spark, source_dir, CATALOGUE))


def expire_old_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh and store the star twice, then remove the replaced copies."""
    wh = refresh_from(spark, source_dir)
    wh.materialize_star()
    wh.refresh(read_source(spark, source_dir, SURVEY), read_source(spark, source_dir, CATALOGUE))
    wh.materialize_star()
    rows = []
    for name, table in (("survey_stage", wh.table("stg_survey")), ("catalogue_stage", wh.table("stg_catalogue")), ("star", wh.table("star"))):
        rows.append((name, table.expire(), len(table.versions()), table.read().count()))
    return spark.createDataFrame(rows, "table_name string, copies_removed bigint, copies_left bigint, row_count bigint")


CHAINS = {"cd_rede": "codigo_rede", "ds_rede": "nome_rede", "ds_razao_social": "empresa"}


def read_warehouse_table(spark: SparkSession, source_dir: str, table: str = "d_estabelecimento",
                         columns: Sequence[str] | Mapping[str, str] | None = CHAINS,
                         condition: str | None = "sk_estabelecimento > 0", distinct: bool = True) -> DataFrame:
    """Chosen columns and rows of a warehouse table; by default the chains and their companies."""
    rows = refreshed_warehouse(spark, source_dir).read(table)
    missing = set(columns or ()) - set(rows.columns)
    if missing:
        raise ValueError(f"{table} has no column {', '.join(sorted(missing))}")
    return scan(spark, rows, columns, condition, distinct)


# -- publishing to a database -----------------------------------------------------

def publish_warehouse_to_database(spark: SparkSession, source_dir: str, url: str | None = None,
                                  user: str | None = None, password: str | None = None) -> DataFrame:
    """Write the seven tables through JDBC and read their row counts back.

    Without a URL the tables go to an in-memory Derby database inside this
    Spark process, which only a local session can reach."""
    from shelfstar.sources import jdbc
    wh = refreshed_warehouse(spark, source_dir)
    if url is None:
        url = jdbc.private_derby_url()
    return jdbc.publish_tables({name: wh.table(name) for name in WAREHOUSE_TABLES}, url, user=user, password=password)
