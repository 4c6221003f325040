"""Texts of an Arrow batch as flat arrays of bytes, words and hashes.

Each block holds whole texts, about ``BLOCK_BYTES`` of them at a time (a longer
text gets a block of its own), so memory does not follow the batch size.  All
hashes are 64-bit and depend only on the bytes hashed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4_000_000
BLOCK_TEXTS = 1_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)

# The bytes that the quality rules count as white space: space, and tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
# ASCII letters and digits, and every byte of a character beyond ASCII.
WORD_BYTES = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    x = x + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_HASH = mix(np.arange(256, dtype=np.uint64))


@dataclass
class TextBlock:
    """Rows ``first`` up to ``last`` of a column; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first


def blocks(column: pa.Array) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), first + BLOCK_TEXTS, len(column))
        yield TextBlock(first, last, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def runs(block: TextBlock, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each longest run of bytes for which ``inside`` is true.

    ``inside`` has one entry for each byte of the block.  Runs end where their text ends.
    """
    cut = np.zeros(len(block.data) + 1, bool)
    cut[block.offsets] = True
    start = np.flatnonzero(inside & (cut[:-1] | ~np.concatenate([[False], inside[:-1]])))
    end = np.flatnonzero(inside & (cut[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    return start, end, text_of(block, start)


def text_of(block: TextBlock, position: np.ndarray) -> np.ndarray:
    return np.searchsorted(block.offsets, position, side="right") - 1


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span; equal spans get equal hashes.  An empty span gets a fixed one."""
    length = end - start
    result = np.zeros(len(start), np.uint64)
    full = length > 0
    if full.any():
        length, start = length[full], start[full]
        before = np.cumsum(length) - length
        place = np.arange(length.sum()) - np.repeat(before, length)
        powers = np.cumprod(np.full(length.max(), _BASE))
        result[full] = np.add.reduceat(_BYTE_HASH[data[place + np.repeat(start, length)]] * powers[place], before)
    return mix(result)


def shingles(words: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each window of ``size`` successive words of a text; returns the hashes and the first words' indexes."""
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(text[: len(text) - size + 1] == text[size - 1 :])
    value = np.zeros(len(first), np.uint64)
    for k in range(size):
        value = value * _BASE + words[first + k]
    return mix(value), first


def counts_by_text(text: np.ndarray, block: TextBlock) -> np.ndarray:
    return np.bincount(text, minlength=len(block))


def sums_by_text(block: TextBlock, values: np.ndarray) -> np.ndarray:
    """Sum a value for each byte over each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[block.offsets])


def take(block: TextBlock, rows: np.ndarray) -> TextBlock:
    """A block of just the given texts."""
    length = np.diff(block.offsets)[rows]
    offsets = np.concatenate([[0], np.cumsum(length)])
    data = block.data[np.arange(offsets[-1]) + np.repeat(block.offsets[:-1][rows] - offsets[:-1], length)]
    return TextBlock(0, len(rows), data, offsets)
