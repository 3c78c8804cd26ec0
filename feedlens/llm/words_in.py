"""Fast search for given 64-bit hashes among many."""

from __future__ import annotations

import numpy as np

_BITS = np.uint64(20)


class Wanted:
    """A fixed list of hashes; ``find`` gives the place of each hash in it, or -1."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.order = np.argsort(hashes)
        self.sorted = hashes[self.order]
        self.seen = np.zeros(1 << int(_BITS), bool)
        self.seen[hashes >> (np.uint64(64) - _BITS)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        out = np.full(len(hashes), -1)
        maybe = np.flatnonzero(self.seen[hashes >> (np.uint64(64) - _BITS)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.sorted, hashes[maybe]), len(self.sorted) - 1)
            hit = self.sorted[at] == hashes[maybe]
            out[maybe[hit]] = self.order[at[hit]]
        return out
