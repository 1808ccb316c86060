"""Medians and mistyped prices against plain versions, over made-up lines."""

import random
import statistics
from decimal import Decimal

from shelfstar.operators.analysis import group_median
from shelfstar.plans import quality as qa
from shelfstar.plans import survey as sv
from shelfstar.sources.storage import Table
from tests.survey_rows import survey_frame, survey_line


def test_medians_match_plain_ones(spark):
    draw = random.Random(4)
    rows = [(k, Decimal(draw.randrange(1, 60)) / 4 if draw.random() < .9 else None) for k in (1, 2, 3, None) for _ in range(draw.randrange(1, 90))]
    found = {r.k: r.median for r in group_median(spark.createDataFrame(rows, "k int, v decimal(12,2)"), ["k"], "v").collect()}
    assert found == {k: statistics.median([v for key, v in rows if key == k and v is not None]) for k in {k for k, v in rows if v is not None}}


def test_mistyped_prices_are_set_aside(spark, scratch_dir):
    # Product 10 has the median 2.05: 20.50 stays, 20.51 goes.
    prices = ["2", "2,10", "2", "2,10", "20,50", "1", "1", "20,51", None, "205", "0,5"]
    lines = [survey_line(src_line=i, PRECO_PESQUISADO=p) for i, p in enumerate(prices)] + [survey_line(src_line=99, CODIGO_PRODUTO="77", PRECO_PESQUISADO="500")]
    median = statistics.median([float(p.replace(",", ".")) for p in prices if p])
    expected = {i for i, p in enumerate(prices) if p and float(p.replace(",", ".")) > 10 * median}
    quarantine, clean = Table(spark, scratch_dir + "/bad", sv.MISTYPED_PRICES), Table(spark, scratch_dir + "/good", sv.STAGED_SURVEY_SCHEMA)
    found = qa.split_mistyped(survey_frame(spark, lines + lines[:9]), quarantine, clean).collect()
    assert {r.src_line for r in found} == expected and len(found) == len(expected) > 0
    assert all(float(r.median_price) == median for r in found)
    assert sorted(map(tuple, clean.read().collect())) == sorted(line for line in lines if line[1] not in expected)


def test_only_files_with_copies_lose_lines(spark):
    # The first file came twice, in part; the lines of both files have equal texts.
    first, second = ([survey_line(src_file=f"pesquisa_t1_{day}.csv", src_line=i) for i in range(4)] for day in ("20190701", "20190708"))
    once = qa.without_copies(survey_frame(spark, first + second + first[1:]))
    assert sorted(map(tuple, once.collect())) == first + second
