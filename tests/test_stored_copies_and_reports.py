"""Standard labels, storage of replaced copies and a bundle's filters over made-up lines."""

import json
import os
from collections import defaultdict

import pytest

from shelfstar.plans import reports
from shelfstar.plans.price_index import monthly_price_index
from shelfstar.plans.warehouse import Warehouse
from shelfstar.sources.storage import Table
from tests.survey_rows import CATALOGUE, catalogue_frame, survey_frame, survey_line

LINES = [
    survey_line(src_line=2, DESCRICAO_BAIRRO="VILA NORTE", ESTABELECIMENTO_REDE="REDE A "),
    survey_line(src_line=3, DESCRICAO_BAIRRO="Vila Norte", ESTABELECIMENTO_REDE="REDE A", CODIGO_PRODUTO="11", PRECO_PESQUISADO=None),
    survey_line(src_line=4, DESCRICAO_BAIRRO="VILA NORTE", CODIGO_PRODUTO="12", CODIGO_ESTABELECIMENTO="4", ESTABELECIMENTO_REDE="REDE B"),
    survey_line(src_line=5, CODIGO_BAIRRO="8", DESCRICAO_BAIRRO=None, CODIGO_PRODUTO="11", PRECO_PESQUISADO=None),
]


@pytest.fixture()
def loaded(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir + "/wh")
    wh.refresh(survey_frame(spark, LINES), catalogue_frame(spark, CATALOGUE))
    wh.materialize_star()
    return wh


def test_second_star_uses_the_standard_labels(spark, loaded):
    first = sorted(map(tuple, loaded.read("star").collect()), key=str)
    labels = {(r.column_name, r.code): tuple(r)[2:] for r in loaded.materialize_standard_star(survey_frame(spark, LINES)).collect()}
    assert labels["ds_bairro", 7] == ("VILA NORTE", 2, 1) and labels["ds_bairro", 8] == ("Não informado", 0, 0)
    # Equally frequent: the spelling without the trailing space comes first.
    assert labels["ds_rede", 3] == ("REDE A", 2, 1)
    star = loaded.read("star_standard")
    assert {(r.cd_bairro, r.ds_bairro) for r in star.collect()} == {(7, "VILA NORTE"), (8, "Não informado")}
    assert {(r.cd_rede, r.ds_rede) for r in star.collect()} == {("03", "REDE A"), ("04", "REDE B")}
    assert star.count() == len(LINES) and star.columns == loaded.read("star").columns
    assert sorted(map(tuple, loaded.read("star").collect()), key=str) == first


def test_replaced_and_stopped_copies_are_removed(spark, loaded):
    table, rows = loaded.table("star"), sorted(map(tuple, loaded.read("star").collect()), key=str)
    loaded.materialize_star()
    table.stage_write(table.read())  # as a stopped run leaves it
    foreign = f"{table.root}/_pending/another-run"
    os.makedirs(foreign)
    assert (table.expire(), len(table.versions()), table.expire()) == (2, 1, 0)
    assert os.path.isdir(foreign)
    with pytest.raises(ValueError):
        table.discard(foreign)
    assert sorted(map(tuple, loaded.read("star").collect()), key=str) == rows


def test_a_bundles_filters_reach_their_own_reports(loaded):
    star = loaded.read("star")

    def rows(**filters):
        out = defaultdict(list)
        for r in reports.report_bundle_rows(reports.report_bundle(star, **filters)).collect():
            out[r.report].append(r.row)
        return {name: sorted(own) for name, own in out.items()}

    plain = rows()
    assert set(plain) == set(reports.BUNDLE_PANELS)
    # A neighbourhood whose only price is missing keeps its row with an empty mean.
    means = [json.loads(row) for row in plain["avg_price_by_neighbourhood_category"]]
    assert all("avg_price" in row for row in means)
    reached = {
        "categories": (["MERCEARIA SECA"], {"avg_price_by_category"}),
        "products": (["Arroz Tipo 1"], {"avg_price_by_category", "price_extreme_by_chain", "daily_price_trend"}),
        "exclude_bairro": ([7], {"avg_price_by_neighbourhood_category"}),
        "bundle_categories": (["HORTIFRUTIGRANJEIROS"], {"avg_price_by_neighbourhood_category"}),
        "exclude_stores": (["030012"], {"product_variety_by_store"}),
    }
    for name, (value, expected) in reached.items():
        found = rows(**{name: value})
        assert {report for report in plain if found.get(report) != plain[report]} == expected, name


@pytest.mark.parametrize("mode", [1, 2])
def test_a_bundle_equals_its_single_reports(loaded, mode):
    star, products = loaded.read("star"), ["Arroz Tipo 1", "Desconhecido"]
    single = {
        "avg_price_by_category": reports.avg_price_by_category(star, ["MERCEARIA SECA"], products),
        "packaging_usage": reports.packaging_usage(star),
        "product_variety_by_store": reports.product_variety_by_store(star, ["030012"]),
        "avg_price_by_neighbourhood_category": reports.avg_price_by_neighbourhood_category(star, [7]),
        "price_extreme_by_chain": reports.price_extreme_by_chain(star, mode, products),
        "daily_price_trend": reports.daily_price_trend(star, products),
    }
    bundle = reports.report_bundle(star, ["MERCEARIA SECA"], products, [7], None, ["030012"], mode)
    assert list(bundle) == list(single)
    for name, report in single.items():
        assert bundle[name].schema.simpleString() == report.schema.simpleString()
        assert sorted(map(str, bundle[name].collect())) == sorted(map(str, report.collect())), name


def test_index_stays_over_months_without_shared_products(spark):
    # Prices double from January to February; March is missing, April has the same products again.
    months = [("05/01/2019", "1"), ("2019-02-05", "2"), ("05/04/2019 00:00:00", "8"), ("05/05/2019", "4"), ("06/05/2019", "0"), ("07/05/2019", "99")]
    lines = [survey_line(src_line=i, DATA_PESQUISA=day, PRECO_PESQUISADO=price) for i, (day, price) in enumerate(months)]
    lines += [survey_line(src_line=50, DATA_PESQUISA="01/03/2019", CODIGO_PRODUTO="999")]
    rows = monthly_price_index(survey_frame(spark, lines), catalogue_frame(spark, CATALOGUE)).collect()
    found = sorted((r.ds_categoria, r.month.month, r.n_products, round(r.price_index, 6)) for r in rows)
    assert found == [("Desconhecido", 3, 0, 100.0), ("MERCEARIA SECA", 1, 0, 100.0), ("MERCEARIA SECA", 2, 1, 200.0),
                     ("MERCEARIA SECA", 4, 0, 200.0), ("MERCEARIA SECA", 5, 1, 100.0)]


def test_the_star_is_stored_without_sorting_its_wide_rows(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.refresh(survey_frame(spark, [survey_line("pesquisa_c1_20190701.csv", 2)]), catalogue_frame(spark, CATALOGUE))
    plans, replace = [], Table.replace
    monkeypatch.setattr(Table, "replace", lambda table, rows: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or replace(table, rows))
    assert wh.materialize_star().count() == 1
    assert len(plans) == 1 and "Sort" not in plans[0]
