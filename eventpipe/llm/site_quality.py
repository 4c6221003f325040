"""Document quality from its own text and from the site and section it comes from.

A text classifier gives each document evidence.  Hosts, and paths within them,
get a posterior mean of that evidence: a small host leans on the mean of all
documents and a small path on its host (empirical Bayes, with the strength of
each prior estimated from how much hosts and paths differ).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpipe.llm.logistic import fit_logistic
from eventpipe.llm.ngrams import labelled_sample
from eventpipe.llm.quality_rules import line_counts, repeated_words, symbol_counts, uppercase_share, word_chars, word_counts
from eventpipe.llm.scratch import stored
from eventpipe.llm.textblocks import TextBlock, blocks


def text_features(block: TextBlock) -> np.ndarray:
    """Shares of symbols, capitals, repeated lines and repeated words, length and word length; all near 0 to 1."""
    words = word_counts(block)
    some = np.maximum(words, 1)
    lines, repeated = line_counts(block)
    columns = [
        np.minimum(symbol_counts(block) / some, 1),
        uppercase_share(block),
        repeated / np.maximum(lines, 1),
        repeated_words(block) / some,
        np.minimum(np.log1p(words) / 10, 1),
        np.minimum(word_chars(block) / some / 20, 1),
        words < 10,
    ]
    return np.stack(columns, axis=1).astype(np.float32)


def train_text_quality(docs: DataFrame, labels: DataFrame, rows_per_label: int = 2000, max_chars: int = 20_000) -> tuple[np.ndarray, float]:
    """Weights and bias of the text classifier, from a bounded sample of ``labels`` (``doc_id``, ``quality``).

    It has about ``rows_per_label`` documents of each label, without those over
    ``max_chars`` characters.  Without labels of both kinds, all texts get the
    same evidence.
    """
    chosen = labelled_sample(labels.select("doc_id", "quality").where("quality IN (0, 1)"), "quality", F.col("doc_id"), rows_per_label)
    texts = docs.select("doc_id", "text").where(F.length("text") <= max_chars).join(chosen, "doc_id")
    rows = texts.orderBy(F.xxhash64("doc_id"), "text").collect()
    good = np.array([row["quality"] for row in rows], bool)
    if not good.any() or good.all():
        return np.zeros(7, np.float32), 0.0
    features = np.concatenate([text_features(block) for block in blocks(pa.array([row["text"] for row in rows]))])
    return fit_logistic(features, good, penalty=1e-5, steps=3000)


def text_evidence(docs: DataFrame, model: tuple[np.ndarray, float], host: Column, path: Column) -> DataFrame:
    """``doc_id``, ``host``, ``path`` and ``evidence``: the probability, by its text alone, that a document is good."""
    source = docs.select("doc_id", host.cast("string").alias("host"), path.cast("string").alias("path"), "text")
    weights, bias = model

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                evidence = 1 / (1 + np.exp(-np.clip(text_features(block) @ weights + bias, -10, 10)))
                rows = batch.slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([*rows.columns[:3], pa.array(evidence, pa.float64())], ["doc_id", "host", "path", "evidence"])

    return source.mapInArrow(judge, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, host STRING, path STRING, evidence DOUBLE")


def _prior_strength(groups: DataFrame) -> float:
    """How many documents a prior counts for: many if the groups' means hardly differ beyond chance."""
    mean = F.col("total") / F.col("n")
    within = F.greatest(F.col("squares") - F.col("total") * mean, F.lit(0.0))
    row = groups.agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum(within).alias("within"), F.sum(F.col("total") * mean).alias("means"), F.sum(F.col("n") ** 2).alias("n2")
    ).first()
    if not row["n"] or row["groups"] < 2 or row["n"] <= row["groups"]:
        return 100.0
    noise = row["within"] / (row["n"] - row["groups"])
    between = row["means"] - row["total"] ** 2 / row["n"] - (row["groups"] - 1) * noise
    spread = between / (row["n"] - row["n2"] / row["n"])
    return float(np.clip(noise / spread, 1, 10_000)) if spread > 0 else 10_000.0


def combine_with_sites(evidence: DataFrame) -> DataFrame:
    """Add ``score``: the document's evidence, shifted by how its path does against all documents.

    A document does not count towards the posteriors it is judged by.  Missing
    hosts, and missing paths of a host, are groups of their own.
    """
    sums = [F.count("*").alias("n"), F.sum("evidence").alias("total"), F.sum(F.col("evidence") ** 2).alias("squares")]
    paths = stored(evidence.groupBy("host", "path").agg(*sums), "path_sums")
    hosts = stored(paths.groupBy("host").agg(*[F.sum(name).alias(name) for name in ("n", "total", "squares")]), "host_sums")
    whole = hosts.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).first()
    overall = float(np.clip(whole["total"] / whole["n"], 0.001, 0.999)) if whole["n"] else 0.5
    host_prior, path_prior = _prior_strength(hosts), _prior_strength(paths)

    sites = paths.alias("p").join(hosts.alias("h"), F.expr("p.host <=> h.host")).select(
        F.col("p.host").alias("_host"), F.col("p.path").alias("_path"), F.col("p.n").alias("path_n"), F.col("p.total").alias("path_total"), F.col("h.n").alias("host_n"), F.col("h.total").alias("host_total")
    )
    joined = evidence.join(stored(sites, "sites"), F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")))
    own = F.col("evidence")
    host_mean = (F.col("host_total") - own + host_prior * overall) / (F.col("host_n") - 1 + host_prior)
    path_mean = (F.col("path_total") - own + path_prior * host_mean) / (F.col("path_n") - 1 + path_prior)

    def log_odds(p: Column) -> Column:
        p = F.least(F.greatest(p, F.lit(0.001)), F.lit(0.999))
        return F.log(p / (1 - p))

    total = log_odds(own) + log_odds(path_mean) - log_odds(F.lit(overall))
    return joined.select(*[F.col(name) for name in evidence.columns], (1 / (1 + F.exp(-total))).alias("score"))


def document_quality(docs: DataFrame, labels: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Judge every document: ``doc_id``, ``evidence``, ``score`` (0 to 1) and ``kept`` (score of ``min_score`` or more).

    A document's source is its host and its language the section within it.
    A null text is judged as an empty one.
    """
    model = train_text_quality(docs, labels)
    evidence = stored(text_evidence(docs, model, F.col("source"), F.col("lang")), "evidence")
    return combine_with_sites(evidence).select("doc_id", "evidence", "score", (F.col("score") >= min_score).alias("kept"))
