"""MinHash signatures of shingle sets, computed for a whole batch at once."""

from __future__ import annotations

import numpy as np

_U = np.uint64


def signatures(sets: np.ndarray, offsets: np.ndarray, hashes: int, seed: int = 1) -> np.ndarray:
    """uint32 array (texts x hashes): for each text the minimum of each of
    ``hashes`` random orders over its set. Rows of empty sets are zero."""
    count = np.diff(offsets)
    filled = np.flatnonzero(count)
    out = np.zeros((len(count), hashes), np.uint32)
    if not len(filled):
        return out
    factors = np.random.default_rng(seed).integers(1, 1 << 63, hashes, dtype=_U) * _U(2) + _U(1)
    starts = offsets[filled]
    scratch = np.empty(len(sets), _U)
    for k, factor in enumerate(factors):
        np.multiply(sets, factor, out=scratch)
        out[filled, k] = np.minimum.reduceat(scratch, starts) >> _U(32)
    return out
