"""Prepare a text corpus for training: five stages over the table of documents.

Each stage takes the documents that the stage before kept.  All but the last
return the columns of ``documents``; the last returns their token ids.  An
empty table stays empty, further columns stay as they are, and rows that repeat
an id stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.llm import byte_pairs, decontamination, language, line_dedup, near_duplicates
from eventpipe.llm.scratch import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without letters.

    Where no document has a language to learn from, letters alone decide.
    """
    model = language.train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language.identify_languages(docs, model)
    return judged.where(F.col("lang_pred") != language.UNDETERMINED).select(*docs.columns)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out the lines that a source repeats on many documents, and drop documents of which nothing is left."""
    cleaned = line_dedup.drop_boilerplate(docs)
    return cleaned.where(F.col("text").rlike(r"\S")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-copies: the one with the least id."""
    classes = near_duplicates.near_duplicate_classes(docs)
    dropped = stored(classes.where("doc_id != class_id").select("doc_id"), "near_copies")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(stored(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return byte_pairs.encode_texts(docs.select("doc_id", "lang", "source", "text"), byte_pairs.read_ranks(spark)).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_site_boilerplate),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
