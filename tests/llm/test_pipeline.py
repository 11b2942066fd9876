"""The corpus pipeline from end to end, on the small tables and on odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from marketlens.sources.tables import read_table
from tests.llm.rows import DOCUMENTS, documents, sentence


def test_stages_keep_the_columns_and_shrink_the_corpus(spark, sf_mid):
    rows = read_table(spark, sf_mid, "documents")
    columns, before = rows.columns, rows.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, sf_mid).checkpoint()
        assert rows.columns == columns and 0 < rows.count() < before
        before = rows.count()
    tokens = corpus_pipeline.to_tokens(spark, rows, sf_mid)
    assert tokens.count() == before and tokens.where("not exact").count() == 0


def test_stages_take_odd_and_repeated_rows(spark, sf_mid):
    docs = documents(spark)
    docs = docs.union(docs.where("doc_id < 12")).union(docs.where("doc_id = 7").selectExpr("null", "text", "lang", "source", "n_chars"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_mid).count() <= docs.count()
        assert stage(spark, docs.limit(0), sf_mid).count() == 0
    kept = corpus_pipeline.drop_similar(spark, docs, sf_mid).where("doc_id is not null")
    assert kept.count() == kept.select("doc_id").distinct().count()


def test_copies_without_an_id_are_dropped(spark, sf_small):
    a, b, c = (sentence(random.Random(seed), 80) for seed in range(3))
    rows = [(7, a), (None, a), (None, a + " end"), (None, b), (None, b), (None, b + " end"), (None, c), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, text, "en", "web", 1) for i, text in rows], DOCUMENTS)
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_similar(spark, docs, sf_small).collect()]
    assert len(kept) == 4 and {(7, a), (None, c), (None, None)} < set(kept)
    assert {text for _, text in kept} & {b, b + " end"}


def test_whole_run(spark, sf_small):
    assert corpus_pipeline.run(spark, sf_small).where("exact").count() > 0


def test_documents_keep_columns_called_like_those_of_a_stage(spark, sf_mid):
    names = ["toxicity", "quality", "given_id", "n_tokens", "mix"]
    docs = documents(spark).selectExpr("*", *[f"concat('{name} of ', doc_id) as {name}" for name in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_mid)
        assert kept.columns == docs.columns
        for row in kept.collect():
            assert [row[name] for name in names] == [f"{name} of {row.doc_id}" for name in names]
