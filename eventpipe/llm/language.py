"""Language identification with a blended-spectrum string kernel.

The kernel of two texts is the number of character n-grams (one to three
characters, hashed) that both hold, over the geometric mean of what each holds.
Sampled texts serve as Nystroem landmarks, and one ridge regression for each
language is fitted in their feature space.  As the kernel is a product of
presence vectors, landmarks and regressions fold into one matrix, and scoring
is one matrix product for each batch of whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from eventpipe.llm.ngrams import labelled_sample, presence
from eventpipe.llm.textblocks import TextBlock, blocks

ORDERS = range(1, 4)
BUCKETS = 1 << 14
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def scores(self, block: TextBlock) -> np.ndarray:
        """A row of scores from 0 to 1, one for each language, for each text."""
        held = _kernel_rows(block)
        return np.clip((held @ self.weights + 1) / 2, 0, 1)


def _kernel_rows(block: TextBlock) -> np.ndarray:
    held = presence(block, ORDERS, np.arange(BUCKETS), BUCKETS).astype(np.float32)
    return held / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))


def fit_languages(sample: list[tuple[str, str]], landmarks: int = 200, ridge: float = 0.01) -> LanguageModel:
    """Fit on (text, language) pairs; every ``len(sample) / landmarks``-th text is a landmark."""
    languages = sorted({language for _, language in sample})
    if not sample:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    rows = np.concatenate([_kernel_rows(block) for block in blocks(pa.array([text.lower() for text, _ in sample]))])
    marks = rows[np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int)]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-4))
    features = (rows @ marks.T) @ root
    wanted = np.array([[1.0 if language == name else -1.0 for name in languages] for _, language in sample])
    solved = np.linalg.solve(features.T @ features + ridge * len(rows) * np.eye(features.shape[1]) / features.shape[1], features.T @ wanted)
    return LanguageModel(languages, (marks.T @ (root @ solved)).astype(np.float32))


def train_language_model(docs: DataFrame, rows_per_language: int = 400, max_chars: int = 20_000) -> LanguageModel:
    """Fit on a bounded sample of ``docs`` (``doc_id``, ``text``, ``lang``).

    It has about ``rows_per_language`` texts of each language, of up to
    ``max_chars`` characters.  Rows without a text or a language teach nothing.
    """
    known = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.length("text") <= max_chars))
    sample = labelled_sample(known, "lang", F.col("doc_id"), rows_per_language).orderBy(F.xxhash64("doc_id"), "text")
    return fit_languages([(row["text"], row["lang"]) for row in sample.select("text", "lang").collect()])


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, judging the whole text and nothing else.

    A null text, one without letters, or a model that has learned no language
    gives "und" with score 0.  Equal scores go to the language first in
    alphabetical order.  Columns of the same names are replaced.
    """
    kept = [f for f in docs.schema if f.name not in ("lang_pred", "score")]
    model_sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_sent.value
        for batch in batches:
            for block in blocks(batch.column("_judged")):
                rows = batch.slice(block.first, len(block))
                scores = model.scores(block) if model.languages else np.zeros((len(block), 1))
                best = scores.argmax(axis=1)
                names = [model.languages[i] if model.languages and judged else UNDETERMINED for i, judged in zip(best, rows.column("_judged").is_valid().to_pylist())]
                certain = np.where([name != UNDETERMINED for name in names], scores[np.arange(len(best)), best], 0.0)
                columns = [rows.column(f.name) for f in kept] + [pa.array(names, pa.string()), pa.array(certain, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + ["lang_pred", "score"])

    text = F.col(f"`{text_column}`")
    judged = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.when(text.rlike(r"\p{L}"), F.lower(text)).alias("_judged"))
    return judged.mapInArrow(predict, StructType(kept + [StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def document_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language, learning from two thirds of them; the rest are marked ``held_out``."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"), model).drop("text")
