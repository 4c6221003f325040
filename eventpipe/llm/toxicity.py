"""Toxicity by a linear classifier on character n-grams scaled by naive Bayes.

A feature is the presence of an n-gram of four to six characters, times the
log ratio of how often toxic and other texts hold it.  Logistic regression on
these features gives the probability that a text is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from eventpipe.llm.logistic import fit_logistic
from eventpipe.llm.ngrams import labelled_sample, ngram_buckets, presence
from eventpipe.llm.textblocks import TextBlock, blocks

ORDERS = range(4, 7)
BITS = 20


@dataclass
class ToxicityModel:
    columns: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, block: TextBlock) -> np.ndarray:
        total = np.zeros(len(block))
        if len(self.weights):
            total = presence(block, ORDERS, self.columns, len(self.weights)).astype(np.float32) @ self.weights
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def fit_toxicity(sample: list[tuple[str, int]], toxic_share: float, features: int = 2048, min_texts: int = 3) -> ToxicityModel:
    """Fit on (text, 0 or 1) pairs; ``toxic_share`` is that of the rows the sample stands for.

    Of the n-grams that at least ``min_texts`` texts hold, the ``features``
    whose counts differ most from what chance gives are used.
    """
    none = np.full(1 << BITS, 0, np.int32)
    toxic = np.array([label for _, label in sample], bool)
    if not toxic.any() or toxic.all():
        return ToxicityModel(none, np.zeros(0, np.float32), 30.0 if len(toxic) and toxic.all() else -30.0)
    cut = [(block, toxic[block.first : block.last]) for block in blocks(pa.array([text.lower() for text, _ in sample]))]
    holders = np.zeros((2, 1 << BITS))
    for block, labels in cut:
        for text, bucket in ngram_buckets(block, ORDERS, BITS):
            pairs = np.unique(text.astype(np.int64) << BITS | bucket)
            for label in (0, 1):
                holders[label] += np.bincount(pairs[labels[pairs >> BITS] == label] & ((1 << BITS) - 1), minlength=1 << BITS)
    smoothed = (holders + 1) / (holders + 1).sum(axis=1, keepdims=True)
    ratio = np.where(holders.sum(axis=0) >= min_texts, np.log(smoothed[1] / smoothed[0]), 0)
    expected = holders.sum(axis=0) * toxic.mean()
    telling = np.where(ratio != 0, np.abs(holders[1] - expected) / np.sqrt(expected + 1), 0)
    chosen = np.argsort(-telling, kind="stable")[:features]
    chosen = chosen[telling[chosen] > 0]
    columns = np.full(1 << BITS, len(chosen), np.int32)
    columns[chosen] = np.arange(len(chosen))
    scale = ratio[chosen].astype(np.float32)
    rows = np.concatenate([presence(block, ORDERS, columns, len(chosen)) for block, _ in cut]) * scale
    weights, bias = fit_logistic(rows, toxic)
    odds = np.log(toxic_share / (1 - toxic_share)) - np.log(toxic.mean() / (1 - toxic.mean()))
    return ToxicityModel(columns, (weights * scale).astype(np.float32), float(bias + odds))


def train_toxicity_model(labelled: DataFrame, docs: DataFrame, rows_per_label: int = 2000, max_chars: int = 20_000) -> ToxicityModel:
    """Fit on a bounded sample of ``labelled`` (``doc_id``, ``toxic``) with its texts from ``docs``.

    It has about ``rows_per_label`` documents of each label, without those over
    ``max_chars`` characters.  Null labels and null texts teach nothing.
    """
    labels = labelled.select("doc_id", "toxic").where("toxic IN (0, 1)")
    counts = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    chosen = labelled_sample(labels, "toxic", F.col("doc_id"), rows_per_label)
    texts = docs.select("doc_id", "text").where(F.length("text") <= max_chars).join(chosen, "doc_id")
    sample = [(row["text"], row["toxic"]) for row in texts.orderBy(F.xxhash64("doc_id"), "text").collect()]
    return fit_toxicity(sample, counts.get(1, 0) / max(1, sum(counts.values())))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``score``, the probability (0 to 1) that the whole text is toxic, to every row.

    A null text scores as an empty one.  A column of the same name is replaced.
    """
    kept = [f for f in docs.schema if f.name != "score"]
    model_sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("_judged")):
                rows = batch.slice(block.first, len(block))
                columns = [rows.column(f.name) for f in kept] + [pa.array(model_sent.value.scores(block), pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + ["score"])

    judged = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.lower(F.col(f"`{text_column}`")).alias("_judged"))
    return judged.mapInArrow(score, StructType(kept + [StructField("score", DoubleType())]))


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document, learning from four fifths of the labels; the rest are marked ``held_out``."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity_model(labels.where(~held_out), docs)
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return score_toxicity(rows, model).drop("text").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
