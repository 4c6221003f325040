"""Bags of word shingles: the features on which near-copies are compared.

Words are runs of letters and digits in lower case.  A shingle is five
successive words; a text of fewer words has one shingle of all its words, and a
text without words has none.  A shingle that occurs n times counts n times.
"""

from __future__ import annotations

import numpy as np

from eventpipe.llm.textblocks import WORD_BYTES, TextBlock, counts_by_text, mix, runs, shingles, span_hashes

SHINGLE_WORDS = 5
_HASH_BITS = np.uint64(48)


def bags(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, 48-bit shingle hash and count of each distinct shingle of each (lower-case) text."""
    start, end, text = runs(block, WORD_BYTES[block.data])
    words = span_hashes(block.data, start, end)
    found, first = shingles(words, text, SHINGLE_WORDS)
    owner = text[first] if len(first) else np.zeros(0, np.int64)
    n_words = counts_by_text(text, block)
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS))
    if len(short):
        begin = (np.cumsum(n_words) - n_words)[short]
        whole = np.zeros(len(short), np.uint64)
        for k in range(SHINGLE_WORDS - 1):
            there = k < n_words[short]
            whole = mix(whole + np.where(there, words[np.minimum(begin + k, len(words) - 1)], np.uint64(0)))
        found, owner = np.concatenate([found, whole]), np.concatenate([owner, short])
    keys = np.sort((owner.astype(np.uint64) << _HASH_BITS) | (found >> (np.uint64(64) - _HASH_BITS)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    count = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    return (keys >> _HASH_BITS).astype(np.int64), keys & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), count


def occurrences(text: np.ndarray, shingle: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bags as sets: the k-th occurrence of a shingle is an element of its own.  Returns text numbers and hashes."""
    kth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(text, count), mix(np.repeat(shingle, count) + (kth.astype(np.uint64) << _HASH_BITS)).view(np.int64)
