"""Deliveries that arrive in pieces, late, twice or damaged, over made-up weeks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from shelfstar.plans import survey as sv
from shelfstar.plans.warehouse import Warehouse
from shelfstar.streaming import deliveries
from tests.survey_rows import CATALOGUE, catalogue_frame, survey_frame
from tests.test_incremental import weekly_lines


def _facts(wh):
    return Counter((r.dt_pesquisa, r.vl_preco_pesquisado) for r in wh.read("f_pesquisa").collect())


def test_every_line_counts_once_in_any_order(spark, scratch_dir):
    landing, wh = scratch_dir + "/landing", Warehouse(spark, scratch_dir + "/wh")
    lines, catalogue = survey_frame(spark, weekly_lines()), catalogue_frame(spark, CATALOGUE)
    for name, where in enumerate(["src_file like '%0715%'", "src_line = 3", "src_line <> 3"]):
        lines.where(where).coalesce(1).write.parquet(f"{landing}/part={name}")
        deliveries.run_complete_stream(spark, landing, sv.STAGED_SURVEY_SCHEMA, wh, catalogue, scratch_dir + "/one")
    typed = sv.typed_observations(lines.distinct())
    expected = Counter((r.dt_pesquisa, r.vl_preco_pesquisado) for r in typed.collect())
    assert _facts(wh) == expected
    deliveries.run_complete_stream(spark, landing, sv.STAGED_SURVEY_SCHEMA, wh, catalogue, scratch_dir + "/two")
    assert _facts(wh) == expected
