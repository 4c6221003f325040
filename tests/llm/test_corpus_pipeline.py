from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F
from test_corpus_operators import documents, edited_copies


def test_every_stage_keeps_its_contract(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert 0 < docs.count() <= before.count()
        assert name == "encoding" or docs.schema == before.schema
    assert docs.where("size(token_ids) = 0").count() == 0


def test_documents_without_any_known_language_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "123", None), (3, None, None)], "doc_id BIGINT, text STRING, lang STRING")
    assert [row["doc_id"] for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_one_whole_copy_of_an_edited_article_is_left(spark):
    texts = edited_copies(random.Random(6))
    docs = documents(spark, texts)
    cleaned = corpus_pipeline.stored(corpus_pipeline.drop_site_boilerplate(spark, docs, ""), "lines")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.keep_one_of_each_class(spark, cleaned, "").collect()}
    left = [i for i in range(10) if i in kept]
    assert left and all(kept[i] == texts[i] for i in left)
    assert len(kept) - len(left) == 290 and not any("Home" in text for text in kept.values())


def test_stages_take_odd_and_empty_tables(spark, data_dir):
    texts = [None, "", "...", "word", "word", "x" * 50_000, "a b " * 9000]
    docs = documents(spark, texts).unionAll(documents(spark, texts[-1:] * 2)).withColumns({name: F.lit("mine") for name in ("size", "lines", "host")})
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            rows = corpus_pipeline.stored(stage(spark, rows, f"{data_dir}/sf0.001"), name)
        found = rows.collect()
    assert found == []
