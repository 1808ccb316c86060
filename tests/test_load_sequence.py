"""A warehouse loaded step by step with made-up deliveries."""

import datetime as dt

from pyspark.sql import functions as F

from shelfstar.plans import reports as rp
from shelfstar.plans.warehouse import Warehouse
from tests.survey_rows import CATALOGUE, catalogue_frame, survey_frame, survey_line

LOAD_TS = dt.datetime(2021, 9, 17, 10, 0, 0)


def snapshot(wh):
    return {name: sorted(tuple(r) for r in wh.read(name).collect())
            for name in ["d_bairro", "d_estabelecimento", "d_produto", "f_pesquisa"]}


def neighbourhoods(wh):
    return {r["sk_bairro"]: (r["cd_bairro"], r["ds_bairro"]) for r in wh.read("d_bairro").collect()}


def test_load_sequence(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir + "/wh")
    cat = catalogue_frame(spark, CATALOGUE)

    # 1: neighbourhoods 7 and 9; one observation delivered twice.
    step1 = [survey_line(src_line=2, DATA_PESQUISA="01/07/2019"),
             survey_line(src_line=3, DATA_PESQUISA="02/07/2019", CODIGO_BAIRRO="9", DESCRICAO_BAIRRO="CENTRO"),
             survey_line(src_line=4, DATA_PESQUISA="02/07/2019", CODIGO_BAIRRO="9", DESCRICAO_BAIRRO="CENTRO")]
    r1 = wh.refresh(survey_frame(spark, step1), cat, load_ts=LOAD_TS)
    assert sorted(neighbourhoods(wh)) == [-3, -2, -1, 1, 2]
    assert r1.facts.loaded_rows == 3 and wh.read("d_data").count() == 368
    assert wh.read("f_pesquisa").select("dt_carga").distinct().collect()[0][0] == LOAD_TS

    # 2: the same input changes nothing.
    before = snapshot(wh)
    r2 = wh.refresh(survey_frame(spark, step1), cat, load_ts=LOAD_TS)
    assert r2.facts.loaded_rows == 0 and r2.facts.skipped_rows == 3
    assert snapshot(wh) == before

    # 3: neighbourhood 7 renamed (ignored), new neighbourhood 8, rows on 3 July.
    step3 = [survey_line(src_file="pesquisa_t1_20190708.csv", src_line=2, DATA_PESQUISA="03/07/2019",
                         DESCRICAO_BAIRRO="VILA NORTE NOVA"),
             survey_line(src_file="pesquisa_t1_20190708.csv", src_line=3, DATA_PESQUISA="03/07/2019",
                         CODIGO_BAIRRO="8", DESCRICAO_BAIRRO="SÃO JOSÉ")]
    wh.refresh(survey_frame(spark, step3), cat, load_ts=LOAD_TS)
    hoods = neighbourhoods(wh)
    assert hoods[1] == (7, "VILA NORTE") and hoods[3] == (8, "SÃO JOSÉ")
    assert wh.read("f_pesquisa").count() == 5

    # 4: rows on or before the watermark are skipped, but their new member is added.
    step4 = [survey_line(src_line=2, DATA_PESQUISA="02/07/2019"),
             survey_line(src_line=3, DATA_PESQUISA="03/07/2019", CODIGO_BAIRRO="11", DESCRICAO_BAIRRO=None)]
    r4 = wh.refresh(survey_frame(spark, step4), cat, load_ts=LOAD_TS)
    assert r4.facts.loaded_rows == 0 and r4.facts.skipped_rows == 2
    assert neighbourhoods(wh)[4] == (11, "Não informado")

    # 5: a product missing from the catalogue resolves to the unknown member.
    wh.refresh(survey_frame(spark, [survey_line(DATA_PESQUISA="04/07/2019", CODIGO_PRODUTO="99")]), cat,
               load_ts=LOAD_TS)
    fact = wh.read("f_pesquisa")
    assert fact.where(F.col("dt_pesquisa") == dt.date(2019, 7, 4)).first()["sk_produto"] == -3
    wh.materialize_star()
    categories = {r[0] for r in rp.avg_price_by_category(wh.read("star")).collect()}
    assert "Desconhecido" in categories and "SAZONAIS E FESTAS" not in categories

    # 6: a new code with two spellings gets two members; its facts use the first.
    step6 = [survey_line(src_line=2, DATA_PESQUISA="05/07/2019", CODIGO_BAIRRO="12", DESCRICAO_BAIRRO="JARDIM"),
             survey_line(src_line=3, DATA_PESQUISA="05/07/2019", CODIGO_BAIRRO="12.0", DESCRICAO_BAIRRO="Jardim")]
    wh.refresh(survey_frame(spark, step6), cat, load_ts=LOAD_TS)
    hoods = neighbourhoods(wh)
    assert hoods[5] == (12, "JARDIM") and hoods[6] == (12, "Jardim")
    day5 = wh.read("f_pesquisa").where(F.col("dt_pesquisa") == dt.date(2019, 7, 5)).collect()
    assert [r["sk_bairro"] for r in day5] == [5, 5]

    # 7: a date outside the calendar keeps its survey date under the unknown date key.
    wh.refresh(survey_frame(spark, [survey_line(DATA_PESQUISA="02/01/2020")]), cat, load_ts=LOAD_TS)
    row = wh.read("f_pesquisa").where(F.col("dt_pesquisa") == dt.date(2020, 1, 2)).first()
    assert row["sk_data"] == -3

    # 8: header-only files change nothing and raise nothing.
    before = snapshot(wh)
    wh.refresh(survey_frame(spark, []), cat, load_ts=LOAD_TS)
    assert snapshot(wh) == before
    assert wh.high_watermark() == dt.date(2020, 1, 2)


def test_empty_first_load_writes_sentinels_and_calendar(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir + "/empty")
    r = wh.refresh(survey_frame(spark, []), catalogue_frame(spark, []))
    counts = {row[0]: row[1] for row in wh.table_counts().collect()}
    assert counts == {"d_data": 368, "d_bairro": 3, "d_embalagem": 3, "d_estabelecimento": 3, "d_produto": 3,
                      "d_unidade_medida": 3, "f_pesquisa": 0}
    assert r.facts.loaded_rows == 0 and wh.high_watermark() == dt.date(1900, 1, 1)


def test_malformed_code_fails_the_load(spark, scratch_dir):
    import pytest
    from shelfstar.plans.warehouse import StagedDataError
    wh = Warehouse(spark, scratch_dir + "/bad")
    bad = [survey_line(CODIGO_BAIRRO="S/N")]
    with pytest.raises(StagedDataError):
        wh.refresh(survey_frame(spark, bad), catalogue_frame(spark, CATALOGUE))
    assert not wh.table("f_pesquisa").exists() and not wh.table("d_bairro").exists()


def test_store_codes_and_first_catalogue_line(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir + "/stores")
    lines = [survey_line(CODIGO_ESTABELECIMENTO="3", CODIGO_ESTABELECIMENTO_FILIAL="12",
                         NUMERO_ENDERECO_ESTABELECIMENTO="120.0", TELEFONE_ESTABELECIMENTO="4130201000.0"),
             survey_line(src_line=3, CODIGO_ESTABELECIMENTO="123", CODIGO_ESTABELECIMENTO_FILIAL="12345",
                         TELEFONE_ESTABELECIMENTO=None)]
    wh.refresh(survey_frame(spark, lines), catalogue_frame(spark, CATALOGUE))
    stores = {r["sk_estabelecimento"]: r for r in wh.read("d_estabelecimento").collect()}
    assert (stores[1]["cd_estabelecimento"], stores[1]["nu_endereco"], stores[1]["nu_telefone"]) == \
        ("030012", "120", "4130201000")
    assert stores[2]["cd_estabelecimento"] == "12312345" and stores[2]["nu_telefone"] is None
    assert stores[-1]["cd_rede"] == "-1" and stores[-1]["ds_rede"] == "Não informado"
    products = {r["cd_produto"]: r for r in wh.read("d_produto").collect()}
    assert products[10]["ds_produto"] == "Arroz Tipo 1" and products[10]["qtd_medida"] == 1.0
    assert products[11]["qtd_medida"] == 500.0 and products[12]["ds_produto"] == 'Banana "Prata"'
    assert products[-2]["qtd_medida"] == -2.0
