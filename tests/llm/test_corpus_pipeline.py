"""The corpus pipeline over small tables.  All texts are made up for the tests."""

import random

import corpus_pipeline

DOC = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK = "which of the following rivers flows through the capital city of the northern province today"


def _write(spark, folder, rows):
    spark.createDataFrame(rows, DOC).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, BENCHMARK)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def _text(seed):
    draw = random.Random(seed)
    return " ".join(draw.choice("river stone field market winter garden letter bridge window morning paper silver".split()) + str(draw.randrange(40)) for _ in range(60))


def test_each_stage_decides(spark, scratch_dir):
    rows = [(i, _text(i), "en", "s", None) for i in range(40)]
    rows += [(50, None, None, None, None), (51, "12 34 !!", "en", "s", None), (52, _text(1), "en", "s", None), (53, _text(3) + " " + BENCHMARK, "en", "s", None)]
    docs = _write(spark, scratch_dir, rows)
    kept = corpus_pipeline.keep_languages(spark, docs, scratch_dir)
    assert {r.doc_id for r in kept.collect()} == {*range(40), 52, 53}
    single = corpus_pipeline.drop_near_duplicates(spark, kept, scratch_dir)
    assert single.columns == docs.columns
    ids = {r.doc_id for r in single.collect()}
    assert len(ids & {1, 52}) == 1 and ids | {1, 52} == {*range(40), 52, 53}
    clean = corpus_pipeline.drop_benchmark_leaks(spark, single, scratch_dir)
    assert {r.doc_id for r in clean.collect()} == ids - {53}
    result = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in result.collect()} == ids - {53}


def test_rows_that_share_a_doc_id_are_judged_apart(spark, scratch_dir):
    rows = [(7, _text(1), "en", "s", None), (7, _text(2), "en", "s", None), (None, _text(3), "en", "s", None), (None, _text(4), "en", "s", None),
            (None, "12", "en", "s", None), (8, _text(5), "en", "s", None), (8, _text(5), "en", "s", None)]
    docs = _write(spark, scratch_dir, rows)
    kept = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.keep_languages(spark, docs, scratch_dir), scratch_dir)
    assert {r.text for r in kept.collect()} == {_text(i) for i in range(1, 6)} and kept.count() == 5


def test_tables_without_languages_or_rows(spark, scratch_dir):
    docs = _write(spark, scratch_dir, [(1, _text(1), None, "s", None), (2, "...", None, "s", None)])
    assert [r.doc_id for r in corpus_pipeline.keep_languages(spark, docs, scratch_dir).collect()] == [1]
    _write(spark, scratch_dir + "/none", [])
    assert corpus_pipeline.run(spark, scratch_dir + "/none").collect() == []
