"""BagMinHash signatures: minwise hashing of multisets.

Each shingle owns Poisson processes over the weight axis, one for each of the
intervals [0, 1), [1, 2), [2, 4), [4, 8), ...  A point has a time, a signature
component and a height (a weight level); a shingle of weight w sees the points
below w.  A component keeps its earliest point.  Two texts keep the same point
with a probability equal to their weighted Jaccard similarity
sum(min(w)) / sum(max(w)).

Points come in order of time and stop at a horizon that fills all components,
so the work for a text follows the signature size and hardly its weights: a
shingle repeated thousands of times has a dozen intervals.
"""

from __future__ import annotations

import numpy as np

from eventpipe.llm.textblocks import mix

_UNIT = 2.0**-53


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) * _UNIT


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """One row of ``size`` point times for each text; a text without shingles has infinite times."""
    result = np.full((n_texts, size), np.inf)
    weight = np.bincount(text, count, n_texts)
    horizon = size * (np.log(size) + 6) / np.maximum(weight, 1)
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1
    level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
    text, shingle, count = (np.repeat(x, levels) for x in (text, shingle, count))
    floor = np.where(level > 0, 2.0 ** (level - 1), 0)
    width = np.where(level > 0, floor, 1)
    seed = mix(mix(shingle) + level.astype(np.uint64))
    todo = np.ones(len(text), bool)
    while todo.any():
        _add_points(result, text[todo], seed[todo], floor[todo], width[todo], count[todo], horizon)
        unfilled = np.isinf(result).any(axis=1) & (weight > 0)
        horizon[unfilled] *= 2
        todo = unfilled[text]
    return result


def _add_points(result, text, seed, floor, width, count, horizon) -> None:
    flat, size = result.reshape(-1), result.shape[1]
    time = np.zeros(len(text))
    while len(text):
        seed = mix(seed)
        time = time - np.log(_uniform(seed)) / width
        near = np.flatnonzero(time < horizon[text])
        text, seed, floor, width, count, time = (x[near] for x in (text, seed, floor, width, count, time))
        spot = _uniform(mix(seed ^ np.uint64(0xA5A5A5A5))) * size
        component = spot.astype(np.int64)
        seen = floor + width * (spot - component) < count
        np.minimum.at(flat, (text * size + component)[seen], time[seen])


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """Hash each of ``bands`` equal slices of every signature, salted with the slice's number."""
    parts = signature.view(np.uint64).reshape(len(signature), bands, signature.shape[1] // bands)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        key = mix(key ^ parts[:, :, k])
    return key.view(np.int64)
