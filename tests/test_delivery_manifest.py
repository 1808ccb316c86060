"""The manifest of delivered files over made-up lines."""

from shelfstar.plans import quality as qa
from tests.survey_rows import survey_frame, survey_line


def test_manifest_tells_contents_apart_without_shuffling_them(spark):
    lines = [survey_line(src_line=2), survey_line(src_line=2), survey_line(src_line=3), survey_line(src_line=3),
             # Made up: a missing value and the text "null" are different contents.
             *[survey_line(src_line=4, TELEFONE_ESTABELECIMENTO=None, PRECO_PESQUISADO=None)] * 2,
             *[survey_line(src_line=5, TELEFONE_ESTABELECIMENTO="null", PRECO_PESQUISADO=None)] * 2]
    manifest = qa.delivery_manifest(survey_frame(spark, lines))
    row = manifest.first()
    assert (row.copies, row.n_lines, row.n_repeat_lines, row.n_late, row.n_null_price) == (2, 4, 1, 0, 2)
    exchanges = [line for line in manifest._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert exchanges and not any("ENDERECO_ESTABELECIMENTO" in line for line in exchanges)
