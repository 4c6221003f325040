"""Quality rules for whole texts, applied as a short-circuit cascade."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from eventpipe.llm.textblocks import WHITE_SPACE, TextBlock, blocks, counts_by_text, mix, runs, shingles, span_hashes, sums_by_text, take

WINDOW_WORDS = 5
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_LOWER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))

Rule = Callable[[TextBlock], np.ndarray]


def word_counts(block: TextBlock) -> np.ndarray:
    return counts_by_text(runs(block, ~WHITE_SPACE[block.data])[2], block)


def symbol_counts(block: TextBlock) -> np.ndarray:
    return sums_by_text(block, _SYMBOLS[block.data])


def word_chars(block: TextBlock) -> np.ndarray:
    """Characters in words, by code point."""
    return sums_by_text(block, ~WHITE_SPACE[block.data] & ((block.data & 0xC0) != 0x80))


def uppercase_share(block: TextBlock) -> np.ndarray:
    """Capitals among the letters A to Z."""
    upper, lower = sums_by_text(block, _UPPER[block.data]), sums_by_text(block, _LOWER[block.data])
    return upper / np.maximum(upper + lower, 1)


def line_counts(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Lines that hold a word, and those of them that equal an earlier one."""
    start, end, text = runs(block, block.data != 10)
    visible = np.concatenate([[0], np.cumsum(~WHITE_SPACE[block.data])])
    full = visible[end] > visible[start]
    start, end, text = start[full], end[full], text[full]
    _, first = np.unique(span_hashes(block.data, start, end) ^ mix(text.astype(np.uint64)), return_index=True)
    lines = counts_by_text(text, block)
    return lines, lines - counts_by_text(text[first], block)


def repeated_words(block: TextBlock) -> np.ndarray:
    """Words that lie in a window of five words found twice or more in the text."""
    start, end, text = runs(block, ~WHITE_SPACE[block.data])
    windows, first = shingles(span_hashes(block.data, start, end), text, WINDOW_WORDS)
    keys = windows ^ mix(text[first].astype(np.uint64))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(block), np.int64)
    first = first[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
    edges = np.bincount(first, minlength=len(start) + 1) - np.bincount(first + WINDOW_WORDS, minlength=len(start) + 1)[: len(start) + 1]
    return counts_by_text(text[np.cumsum(edges)[:-1] > 0], block)


# Each rule tells which texts to reject.
RULES: dict[str, Rule] = {
    "symbols": lambda block: symbol_counts(block) > 0.3 * word_counts(block),
    "shouting": lambda block: uppercase_share(block) > 0.5,
    "long words": lambda block: word_chars(block) > 40 * word_counts(block),
    "repeated lines": lambda block: (lambda lines, repeated: repeated > 0.3 * lines)(*line_counts(block)),
}


def order_rules(sample: list[str], rules: dict[str, Rule]) -> list[str]:
    """Order rules by the share of the sample that each rejects per second it takes."""
    gain = {}
    for name, rule in rules.items():
        rejected, began = 0, time.perf_counter()
        for block in blocks(pa.array(sample, pa.string())):
            rejected += int(rule(block).sum())
        gain[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: (-gain[name], name))


def _sample(docs: DataFrame, text: Column, rows: int) -> list[str]:
    """The starts of so many distinct texts, chosen by their hashes.  Hashes are compared first, so only chosen texts are sent."""
    hashed = docs.select(F.xxhash64(text).alias("hash"), F.substring(text, 1, 20_000).alias("text")).where("text IS NOT NULL")
    chosen = [row["hash"] for row in hashed.select("hash").distinct().orderBy("hash").limit(rows).collect()]
    texts = hashed.where(F.col("hash") <= (chosen[-1] if chosen else 0)).groupBy("hash").agg(F.first("text").alias("text"))
    return [row["text"] for row in texts.orderBy("hash").collect()]


def pass_rules(docs: DataFrame, text_column: str = "text", rules: dict[str, Rule] | None = None, sample: DataFrame | None = None, sample_rows: int = 200, result: str = "kept") -> DataFrame:
    """Add a boolean column that is true for the rows whose whole text passes every rule.

    Cost and selectivity of each rule are measured on about ``sample_rows``
    texts of ``sample`` (by default ``docs``); the rule with the most rejections per second then goes first, and a
    text is judged no further once a rule rejects it.  The order changes the
    time taken, never the result.  A null text counts as empty, and an empty
    text breaks no rule.  ``result`` replaces a column of that name.
    """
    rules = RULES if rules is None else rules
    text = F.col(f"`{text_column}`")
    kept = [f for f in docs.schema if f.name != result]
    order = order_rules(_sample(docs if sample is None else sample, text, sample_rows), rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("_judged")):
                left = np.arange(len(block))
                for name in order:
                    if len(left):
                        left = left[~rules[name](take(block, left))]
                passed = np.zeros(len(block), bool)
                passed[left] = True
                rows = batch.slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([rows.column(f.name) for f in kept] + [pa.array(passed)], [f.name for f in kept] + [result])

    judged = docs.select(*[F.col(f"`{f.name}`") for f in kept], text.alias("_judged"))
    return judged.mapInArrow(judge, StructType(kept + [StructField(result, BooleanType())]))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            rows = batch.slice(block.first, len(block))
            counts = [word_counts(block), word_chars(block), symbol_counts(block), line_counts(block)[1], repeated_words(block)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text"), *[pa.array(x, pa.int64()) for x in counts]],
                ["doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
            )


def document_quality_rules(docs: DataFrame) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer than ten words,
    or over a fifth of them in repeated windows) and ``kept``, which is true if
    that did not fail and no rule of the cascade rejects the text.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = ", ".join(f"{name} BIGINT" for name in names)
    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.select("doc_id", "text").mapInArrow(_measure, f"doc_id {kind}, text STRING, {fields}")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    # Texts that have failed already go through the cascade as nulls, at no cost.
    marked = measured.select("doc_id", *names, failed.alias("base_failed"), F.when(~failed, F.col("text")).alias("text"))
    judged = pass_rules(marked, sample=docs)
    return judged.select("doc_id", *names, "base_failed", (~F.col("base_failed") & F.col("kept")).alias("kept"))
