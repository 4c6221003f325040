"""Find training documents that contain benchmark items, edited ones included."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from eventpipe.llm.textblocks import WORD_BYTES, blocks, runs, shingles, span_hashes

SEED_WORDS = 3
# A seed is rare if three words drawn at random from the corpus give it less often than this.
RARE = 1e-7
SEEDS_AT_LEAST = 8
MISMATCH = GAP = np.float32(0.5)
# Characters of benchmark text that are sent to the executors at a time.
ITEM_CHARS = 20_000_000
CELLS = 2_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", min_score: float = 0.5
) -> DataFrame:
    """Pairs of documents and the benchmark items they contain, with a score.

    Returns ``id_column``, ``item_column`` and ``score``, a row for each
    document and item whose best local alignment reaches ``min_score``.  The
    score is 1 for each equal word less 0.5 for each changed, added or left out
    one, over the item's number of words; a verbatim copy scores 1.  Words are
    runs of letters and digits, in any case.

    Seeds are the item's windows of three words that are rare by the
    frequencies of their words in the whole corpus, and at least its eight
    rarest.  Every place where a document holds a seed is aligned with the
    item.  Null texts match nothing, nor do items of fewer than three words.
    Repeated rows give repeated pairs.  The benchmark goes to the executors in
    portions of bounded size, each compared with all documents.
    """
    items = benchmark.select(F.col(f"`{item_column}`").alias("item"), F.lower(F.col("`text`")).alias("text")).where("text IS NOT NULL")
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.lower(F.col(f"`{text_column}`")).alias("text")).where("text IS NOT NULL")
    portions = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / ITEM_CHARS))
    found = None
    for portion in range(portions):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(portions)) == portion).orderBy("item", "text").collect()
        pairs = _search(texts, [row["item"] for row in rows], [row["text"] for row in rows], items.schema["item"], min_score)
        found = pairs if found is None else found.unionByName(pairs)
    return found.withColumnsRenamed({"id": id_column, "item": item_column})


@dataclass
class _Items:
    words: np.ndarray  # of all items, one after the other
    first: np.ndarray  # each item's first word, and the end
    seeds: np.ndarray = None  # sorted hashes, and the items and places they are from
    seed_item: np.ndarray = None
    seed_place: np.ndarray = None


def _words(block) -> tuple[np.ndarray, np.ndarray]:
    start, end, text = runs(block, WORD_BYTES[block.data])
    return span_hashes(block.data, start, end), text


def _search(texts: DataFrame, ids: list, items: list[str], item_field: StructField, min_score: float) -> DataFrame:
    parts = [(words, text + block.first) for block in blocks(pa.array(items, pa.string())) for words, text in [_words(block)]]
    words = np.concatenate([w for w, _ in parts]) if parts else np.zeros(0, np.uint64)
    owner = np.concatenate([t for _, t in parts]) if parts else np.zeros(0, np.int64)
    known = _Items(words, np.searchsorted(owner, np.arange(len(items) + 1)))
    _choose_seeds(known, owner, _word_shares(texts, np.unique(words)))
    sent = texts.sparkSession.sparkContext.broadcast((known, pa.array(ids)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ids = sent.value
        for batch in batches:
            for block in blocks(batch.column("text")):
                text, item, score = _leaks(known, *_words(block), min_score)
                if len(text):
                    rows = batch.column("id").take(pa.array(text + block.first))
                    yield pa.RecordBatch.from_arrays([rows, ids.take(pa.array(item)).cast(wanted), pa.array(score, pa.float64())], ["id", "item", "score"])

    from pyspark.sql.pandas.types import to_arrow_type

    wanted = to_arrow_type(item_field.dataType)
    return texts.mapInArrow(search, StructType([texts.schema["id"], item_field, StructField("score", DoubleType())]))


def _word_shares(texts: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """The share that each of the ``wanted`` words has of all words of the corpus."""
    sent = texts.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = sent.value
        counts = np.zeros(len(wanted) + 1, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                words, _ = _words(block)
                place = np.searchsorted(wanted, words)
                there = np.flatnonzero(np.append(wanted, 0)[place] == words)
                counts += np.bincount(place[there], minlength=len(counts))
                counts[-1] += len(words) - len(there)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen])], ["place", "n"])

    counts = np.zeros(len(wanted) + 1)
    for row in texts.select("text").mapInArrow(count, "place BIGINT, n BIGINT").groupBy("place").agg(F.sum("n").alias("n")).collect():
        counts[row["place"]] = row["n"]
    return counts[:-1] / max(counts.sum(), 1)


def _choose_seeds(known: _Items, owner: np.ndarray, shares: np.ndarray) -> None:
    seeds, first = shingles(known.words, owner, SEED_WORDS)
    share = shares[np.searchsorted(np.unique(known.words), known.words)] if len(known.words) else np.zeros(0)
    chance = np.prod([share[first + k] for k in range(SEED_WORDS)], axis=0)
    by_rarity = np.lexsort((first, chance, owner[first]))
    rank = np.empty(len(first), np.int64)
    rank[by_rarity] = np.arange(len(first)) - np.searchsorted(owner[first], owner[first])[by_rarity]
    kept = np.flatnonzero((chance < RARE) | (rank < SEEDS_AT_LEAST))
    kept = kept[np.argsort(seeds[kept], kind="stable")]
    known.seeds, known.seed_item = seeds[kept], owner[first[kept]]
    known.seed_place = first[kept] - known.first[known.seed_item]


def _leaks(known: _Items, words: np.ndarray, text: np.ndarray, min_score: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, item and best score of each pair that reaches ``min_score``."""
    windows, first = shingles(words, text, SEED_WORDS)
    low = np.searchsorted(known.seeds, windows)
    hit = np.flatnonzero(np.append(known.seeds, 0)[low] == windows) if len(known.seeds) else np.zeros(0, np.int64)
    low, many = low[hit], np.searchsorted(known.seeds, windows[hit], side="right") - low[hit]
    seed = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
    place, item = np.repeat(first[hit], many), known.seed_item[seed]
    # Seeds of one copy lie on nearby diagonals; each stretch of diagonals is aligned once.
    length = np.diff(known.first)[item]
    slack = length // 4 + 4
    stretch = (place - known.seed_place[seed]) // slack
    spots = np.unique(np.stack([text[place], item, stretch]), axis=1)
    text_of_spot, item, stretch = spots
    length = np.diff(known.first)[item]
    slack = length // 4 + 4
    score = np.zeros(len(item))
    text_first = np.searchsorted(text, np.arange(text[-1] + 2)) if len(text) else np.zeros(1, np.int64)
    order = np.argsort(length, kind="stable")
    while len(order):
        widest = length[order[: max(1, CELLS // (3 * int(length[order[0]]) + 16))]]
        some = order[: max(1, min(len(widest), CELLS // (3 * int(widest[-1]) + 16)))]
        order = order[len(some) :]
        begin = np.maximum((stretch[some] - 1) * slack[some], text_first[text_of_spot[some]])
        end = np.minimum((stretch[some] + 2) * slack[some] + length[some], text_first[text_of_spot[some] + 1])
        score[some] = _align(_padded(known.words, known.first[item[some]], length[some], 1), _padded(words, begin, end - begin, 2)) / length[some]
    good = score >= min_score
    pairs, which = np.unique(np.stack([text_of_spot[good], item[good]]), axis=1, return_inverse=True)
    best = np.zeros(pairs.shape[1])
    np.maximum.at(best, which.reshape(-1), score[good])
    return pairs[0], pairs[1], best


def _padded(words: np.ndarray, first: np.ndarray, length: np.ndarray, filler: int) -> np.ndarray:
    place = np.arange(length.max())
    inside = place < length[:, None]
    return np.where(inside, words[np.where(inside, first[:, None] + place, 0)], np.uint64(filler))


def _align(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Smith-Waterman score of each row of ``items`` with the same row of ``passages``."""
    row = np.zeros((len(items), passages.shape[1] + 1), np.float32)
    fall = GAP * np.arange(passages.shape[1] + 1, dtype=np.float32)
    best = np.zeros(len(items), np.float32)
    for k in range(items.shape[1]):
        step = row[:, :-1] + np.where(passages == items[:, k : k + 1], np.float32(1), -MISMATCH)
        row[:, 1:] = np.maximum(np.maximum(step, row[:, 1:] - GAP), 0)
        row = np.maximum.accumulate(row + fall, axis=1) - fall
        best = np.maximum(best, row.max(axis=1))
    return best
