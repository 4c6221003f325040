"""Each corpus operator applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.llm import (
    byte_pairs,
    decontamination,
    jaccard_join,
    language,
    line_dedup,
    merkle,
    near_duplicates,
    personal_data,
    quality_rules,
    ranked_search,
    sharding,
    site_quality,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    return sharding.shard_documents(_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    return byte_pairs.encoding_digests(_table(spark, folder, "documents"), byte_pairs.read_ranks(spark))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    return language.document_languages(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity.document_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    return personal_data.document_personal_data(_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality_rules.document_quality_rules(_table(spark, folder, "documents"))


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    return line_dedup.drop_boilerplate(_table(spark, folder, "documents")).select("doc_id", "source", "text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    return site_quality.document_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return ranked_search.top_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    return jaccard_join.similar_document_groups(_table(spark, folder, "documents"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs for all documents, where the texts of a fifth of them have since lost their capitals."""
    text = F.col("text")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return merkle.prove_documents(_table(spark, folder, "documents"), F.when(tampered, merkle.lower_ascii(text)).otherwise(text))
