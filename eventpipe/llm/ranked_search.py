"""Ranked search of texts by their words, over an index of length strata.

A document's length enters its score only through a rounded number m, so documents
of equal m form a stratum: in it, the impact of a word depends on its count alone and
is worked out once for each count.  A stratum's greatest impacts bound every score in it.

All scores are whole numbers, the same on every machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from eventpipe.llm.scratch import stored
from eventpipe.llm.textblocks import WORD_BYTES, TextBlock, blocks, runs, span_hashes

# Characters of queries that are searched for in one pass over the documents.
PASS_CHARS = 20_000_000
# Large strata are cut into parts of about so many documents.
STRATUM_DOCS = 4096

INDEX = "m BIGINT, part BIGINT, {id}, term ARRAY<INT>, tf ARRAY<INT>, holders ARRAY<INT>, docs ARRAY<INT>"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class QueryBatch:
    """Queries as numbers into a sorted vocabulary of word hashes; query i has words ``ends[i]`` up to ``ends[i + 1]``."""

    rows: list
    vocabulary: np.ndarray
    terms: np.ndarray
    repeats: np.ndarray
    ends: np.ndarray


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query, the ``k`` documents that score highest for its words.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``.
    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Words are runs of ASCII letters and digits and of any other characters
    beyond ASCII, with A to Z lower-cased.  With N documents that have words, L words in all and n in the
    document, m is 75 + 25 n N / L.  A word that occurs tf times in it and in df
    documents adds w * (10^9 tf / (1000 tf + 12 m)), where w is
    1000 ln((2 N + 2) / (2 df + 1)), for each time that the query has it; all divisions round down.

    Only documents with a score above 0 are listed, equal scores by ascending
    ``doc_id``.  A null or empty query finds nothing and a null text is never found.  Rows that repeat
    an id are queries, or documents, of their own.  Other columns are ignored.
    """
    asked = stored(queries.select(F.monotonically_increasing_id().alias("query"), "item_id", "text").where("text IS NOT NULL"), "queries")
    passes = math.ceil((asked.agg(F.sum(F.length("text"))).first()[0] or 0) / PASS_CHARS)
    found = [_search(docs, asked.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == turn), k) for turn in range(passes)]
    if not found:
        found = [asked.join(docs.select("doc_id"), F.lit(False)).select("query", "doc_id", F.lit(0).cast("bigint").alias("score"))]
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).join(asked, "query").select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The best documents of each part of the index for queries that fit into memory: ``query``, ``doc_id``, ``score``."""
    context = docs.sparkSession.sparkContext
    queries = _query_batch(asked)
    vocabulary = context.broadcast(queries.vocabulary)
    doc_id = docs.select("doc_id").schema[0]
    id_type = doc_id.dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(
        lambda batches: _count_terms(batches, vocabulary.value), f"doc_id {id_type}, n BIGINT, terms ARRAY<INT>, tfs ARRAY<INT>"
    )
    counted = stored(counted.where("n > 0"), "term_counts")
    n_docs, n_words = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row for each word of the queries at most.
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).collect()
    weights = np.zeros(len(queries.vocabulary), np.int64)
    for term, df in held:
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    m = F.expr(f"75 + (25L * n * {n_docs}L) div {max(n_words, 1)}L")
    strata = counted.where("size(terms) > 0").withColumn("m", m)
    parts = strata.groupBy("m").agg(F.ceil(F.count("*") / STRATUM_DOCS).alias("parts"))
    strata = strata.join(parts, "m").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    index_schema = INDEX.format(id=f"doc_id ARRAY<{id_type}>")
    index = stored(strata.select("m", "part", "doc_id", "terms", "tfs").groupBy("m", "part").applyInArrow(_index_part, index_schema), "index")

    shared = context.broadcast((queries, weights))
    bounds = index.select("m", "part", F.size("doc_id").alias("size"), "term", "tf").mapInArrow(
        lambda batches: _bounds(batches, *shared.value), "m BIGINT, part BIGINT, size INT, query INT, bound BIGINT"
    )
    # Each query first visits the most promising part; its k-th score there is one that every other part has to reach.
    order = F.struct("bound", "m", "part")
    first = bounds.where(F.col("size") >= k).groupBy("query").agg(F.max(order).alias("best")).select("query", "best.m", "best.part")
    visits = first.groupBy("m", "part").agg(F.collect_list("query").alias("visitors"))
    found_schema = StructType([StructField("query", asked.schema["query"].dataType), doc_id, StructField("score", asked.schema["query"].dataType)])
    nothing = np.ones(len(queries.rows), np.int64)
    tried = index.join(visits, ["m", "part"]).mapInArrow(lambda batches: _best(batches, *shared.value, nothing, k), found_schema)
    reached = tried.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("score")).where(F.col("n") >= k).collect()
    least = nothing.copy()
    number = {query: i for i, query in enumerate(queries.rows)}
    for query, _, score in reached:
        least[number[query]] = score
    return stored(index.mapInArrow(lambda batches: _best(batches, *shared.value, least, k), found_schema), "found")


def _words(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of each word."""
    data = _LOWER[block.data]
    start, end, text = runs(block, WORD_BYTES[data])
    return span_hashes(data, start, end), text


def _query_batch(asked: DataFrame) -> QueryBatch:
    rows = asked.select("query", "text").toArrow()
    words, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for block in blocks(rows["text"]):
        word, text = _words(block)
        words.append(word)
        owners.append(text + block.first)
    vocabulary, term = np.unique(np.concatenate(words), return_inverse=True)
    size = max(len(vocabulary), 1)
    pairs, repeats = np.unique(np.concatenate(owners) * size + term, return_counts=True)
    ends = np.searchsorted(pairs // size, np.arange(len(rows) + 1))
    return QueryBatch(rows["query"].to_pylist(), vocabulary, pairs % size, repeats, ends)


def _lists(ends: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))


def _count_terms(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of words, and how often it has each word of the vocabulary that occurs in it."""
    size = max(len(vocabulary), 1)
    for batch in batches:
        for block in blocks(batch.column("text")):
            word, text = _words(block)
            term = np.searchsorted(vocabulary, word)
            known = term < len(vocabulary)
            known[known] = vocabulary[term[known]] == word[known]
            pairs, tf = np.unique(text[known] * size + term[known], return_counts=True)
            ends = np.searchsorted(pairs // size, np.arange(len(block) + 1))
            n = pa.array(np.bincount(text, minlength=len(block)).astype(np.int64))
            doc_id = batch.column("doc_id").slice(block.first, len(block))
            yield pa.RecordBatch.from_arrays([doc_id, n, _lists(ends, pairs % size), _lists(ends, tf)], ["doc_id", "n", "terms", "tfs"])


def _index_part(rows: pa.Table) -> pa.Table:
    """One row for a part of a stratum: for each word and count, how many documents hold it and which."""
    rows = rows.combine_chunks()
    terms, tfs = rows["terms"].combine_chunks(), rows["tfs"].combine_chunks()
    doc = np.repeat(np.arange(len(rows)), terms.value_lengths().to_numpy())
    term, tf = terms.flatten().to_numpy(), tfs.flatten().to_numpy()
    order = np.lexsort((doc, tf, term))
    doc, term, tf = doc[order], term[order], tf[order]
    new = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (tf[1:] != tf[:-1])]))
    ids = rows["doc_id"].combine_chunks()
    columns = {
        "m": rows["m"].slice(0, 1),
        "part": rows["part"].slice(0, 1),
        "doc_id": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
        "term": _lists([0, len(new)], term[new]),
        "tf": _lists([0, len(new)], tf[new]),
        "holders": _lists([0, len(new)], np.diff(np.append(new, len(doc)))),
        "docs": _lists([0, len(doc)], doc),
    }
    return pa.table(columns)


def _impacts(row: dict, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word and impact of each word and count in a part of the index."""
    term, tf = row["term"].values.to_numpy(), row["tf"].values.to_numpy().astype(np.int64)
    return term, weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * row["m"].as_py()))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _bounds(batches: Iterator[pa.RecordBatch], queries: QueryBatch, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each part of the index and each query, a score that no document there exceeds."""
    for row in _parts(batches):
        bound = _bound(*_impacts(row, weights), queries)
        columns = [pa.array([row[name].as_py()] * len(bound), kind) for name, kind in (("m", pa.int64()), ("part", pa.int64()), ("size", pa.int32()))]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(np.arange(len(bound), dtype=np.int32)), pa.array(bound)], ["m", "part", "size", "query", "bound"])


def _bound(term: np.ndarray, impact: np.ndarray, queries: QueryBatch) -> np.ndarray:
    greatest = np.zeros(len(queries.vocabulary), np.int64)
    np.maximum.at(greatest, term, impact)
    return np.diff(np.concatenate([[0], np.cumsum(greatest[queries.terms] * queries.repeats)])[queries.ends])


def _best(batches: Iterator[pa.RecordBatch], queries: QueryBatch, weights: np.ndarray, least: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of each part for each query, of those that score ``least`` or more.

    A part whose bound is lower is not visited.  Where the part lists
    ``visitors``, only those queries visit it.
    """
    for row in _parts(batches):
        term, impact = _impacts(row, weights)
        holders = row["holders"].values.to_numpy()
        term, impact, docs = np.repeat(term, holders), np.repeat(impact, holders), row["docs"].values.to_numpy()
        start = np.searchsorted(term, np.arange(len(queries.vocabulary) + 1))
        ids = row["doc_id"].values
        visitors = np.flatnonzero(_bound(term, impact, queries) >= least)
        if "visitors" in row:
            visitors = np.intersect1d(visitors, row["visitors"].values.to_numpy())
        found = [(np.zeros(0, np.int64),) * 3]
        for query in visitors:
            mine = slice(queries.ends[query], queries.ends[query + 1])
            first, length = start[queries.terms[mine]], np.diff(start)[queries.terms[mine]]
            at = np.arange(length.sum()) + np.repeat(first - np.cumsum(length) + length, length)
            score = np.zeros(len(ids), np.int64)
            np.add.at(score, docs[at], impact[at] * np.repeat(queries.repeats[mine], length))
            good = np.flatnonzero(score >= least[query])
            if len(good) > k:
                kth = np.partition(score[good], -k)[-k]
                good = good[score[good] >= kth]
            found.append((np.full(len(good), queries.rows[query]), good, score[good]))
        query, good, score = map(np.concatenate, zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(query), ids.take(pa.array(good)), pa.array(score)], ["query", "doc_id", "score"])
