"""Which character n-grams occur in each text, and samples to learn from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpipe.llm.scratch import stored
from eventpipe.llm.textblocks import TextBlock

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0x2545F491], np.uint32)


def ngram_buckets(block: TextBlock, orders: range, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order n, the text number and bucket (of 2**bits) of every n successive characters of a text."""
    heads = (block.data & 0xC0) != 0x80
    ends = np.concatenate([[0], np.cumsum(heads)])[block.offsets]
    characters = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    text = np.repeat(np.arange(len(block), dtype=np.int32), np.diff(ends))
    whole = np.ones(len(characters), bool)
    value = np.zeros(len(characters), np.uint32)
    for n in range(1, orders.stop):
        value = value[: len(characters) - n + 1] + characters[n - 1 :] * _FACTORS[n - 1]
        whole = whole[: len(value)]
        if n > 1:
            cut = ends[1:-1] - (n - 1)
            whole[cut[(cut >= 0) & (cut < len(whole))]] = False
        if n in orders:
            mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            yield text[: len(value)][whole], ((mixed ^ (mixed >> np.uint32(13))) >> np.uint32(32 - bits))[whole]


def presence(block: TextBlock, orders: range, columns: np.ndarray, width: int) -> np.ndarray:
    """A row of ``width`` zeros and ones for each text.

    ``columns`` has a column for each bucket, or ``width`` for buckets to leave out.
    """
    found = np.zeros((len(block), width + 1), np.uint8)
    flat = found.reshape(-1)
    for text, bucket in ngram_buckets(block, orders, int(len(columns)).bit_length() - 1):
        flat[text.astype(np.int64) * (width + 1) + columns[bucket]] = 1
    return found[:, :width]


def labelled_sample(rows: DataFrame, label: str, draw: Column, per_label: int) -> DataFrame:
    """Keep about ``per_label`` rows of each label, by the hash of ``draw``; rare labels stay whole."""
    counts = {row[label]: row["count"] for row in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, per_label / n))])
    fraction = F.pmod(F.xxhash64(draw), F.lit(1 << 32)) / F.lit(float(1 << 32))
    return stored(rows.where(fraction < share[F.col(label)]), "sample")
