"""Late lines, widened calendars and stopped stagings over made-up deliveries."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from shelfstar.plans.warehouse import StagedDataError, Warehouse
from tests.survey_rows import CATALOGUE, catalogue_frame, survey_frame, survey_line
from tests.test_incremental import FACT_COLS, weekly_lines


def _facts(wh):
    return Counter(tuple(r) for r in wh.read("f_pesquisa").select(*FACT_COLS).collect())


def test_each_line_counts_once_without_copies(spark, scratch_dir):
    lines = survey_frame(spark, weekly_lines())
    wh = Warehouse(spark, scratch_dir + "/wh")
    wh.load_dimensions(lines, catalogue_frame(spark, CATALOGUE))
    for part in (1, 0, 1):
        wh.load_missing_lines(lines.where(F.col("src_line") % 2 == part), copies=False)
    assert wh.read("f_pesquisa").count() == lines.select("src_file", "src_line").distinct().count()


def test_calendar_grows_and_facts_get_their_day(spark, scratch_dir):
    days = ["31/12/2018", "02/01/2019", "02/01/2019", "15/06/2019", "03/01/2020"]
    lines = survey_frame(spark, [survey_line(src_line=i, DATA_PESQUISA=day, CODIGO_PRODUTO="10" if i else "99") for i, day in enumerate(days)])
    wh = Warehouse(spark, scratch_dir + "/wh")
    wh.refresh(lines, catalogue_frame(spark, CATALOGUE))
    known, before = {r.sk_data: r for r in wh.read("d_data").collect()}, _facts(wh)
    assert sum(n for row, n in before.items() if row[0] == -3) == 2
    assert wh.extend_calendar().added == 365 + 366
    assert wh.repair_dates() == ["2018-12", "2020-01"]
    calendar = {r.sk_data: r for r in wh.read("d_data").collect()}
    assert all(calendar[key] == row for key, row in known.items())
    assert [calendar[366].dt_referencia, calendar[366 + 730].dt_referencia] == [dt.date(2018, 1, 1), dt.date(2020, 12, 31)]
    after = _facts(wh)
    assert all(calendar[row[0]].dt_referencia == row[6] for row in after)
    assert Counter(row[1:] for row in after.elements()) == Counter(row[1:] for row in before.elements())
    assert wh.extend_calendar().added == 0 and wh.repair_dates() == [] and _facts(wh) == after
    # Later loads and repairs see the restated rows only.
    assert wh.load_missing_lines(lines).months == {} and wh.high_watermark() == dt.date(2020, 1, 3)


def test_bad_lines_leave_staging_as_it_was(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir + "/wh")
    wh.stage_survey(survey_frame(spark, [survey_line()]), check=True)
    with pytest.raises(StagedDataError):
        wh.stage_survey(survey_frame(spark, [survey_line(CODIGO_PRODUTO="?")]), check=True)
    assert [r.CODIGO_PRODUTO for r in wh.read("stg_survey").collect()] == ["10"]


def test_load_time_is_kept_in_any_time_zone_and_nothing_new_writes_nothing(spark, scratch_dir):
    zone, at = spark.conf.get("spark.sql.session.timeZone"), dt.datetime(2019, 7, 9, 10)
    wh = Warehouse(spark, scratch_dir + "/wh")
    lines, catalogue = survey_frame(spark, [survey_line()]), catalogue_frame(spark, CATALOGUE)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        wh.refresh(lines, catalogue, load_ts=at)
        assert [r.dt_carga for r in wh.read("f_pesquisa").collect()] == [at]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    repeated = wh.refresh(lines, catalogue, load_ts=at).facts
    assert (repeated.loaded_rows, repeated.skipped_rows, repeated.published) == (0, 1, None)
    assert len(wh.table("f_pesquisa").batches()) == 1
