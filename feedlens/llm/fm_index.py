"""A compressed full-text index (FM-index) of integer sequences, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

from feedlens.llm.words import mix


def order_by_prefix(symbols: np.ndarray, length: int) -> np.ndarray:
    """Positions in the order of the next ``length`` symbols; the end counts as lowest. Sorts by runs of doubling length."""
    def ranks(first: np.ndarray, step: int) -> np.ndarray:
        later = np.zeros(len(first), np.int64)
        later[:max(len(first) - step, 0)] = first[step:] + 1
        return np.unique(first * (int(first.max(initial=0)) + 2) + later, return_inverse=True)[1]

    rank, size = np.unique(symbols, return_inverse=True)[1], 1
    while size < length:
        step = min(size, length - size)
        rank, size = ranks(rank, step), size + step
    return np.argsort(rank, kind="stable")


class Bits:
    """A packed bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray) -> None:
        self.words = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)


class FmIndex:
    """Finds runs of ``longest`` symbols, or down to half as many. Holds the transformed sequence as a wavelet tree, level by level.

    The ranges of all runs of half the length are kept in a table, from which searches start.
    """

    def __init__(self, symbols: np.ndarray, longest: int) -> None:
        self.order = order_by_prefix(symbols, longest)
        left = symbols[self.order - 1]
        size = int(symbols.max(initial=0)) + 1
        self.smaller = np.append(0, np.cumsum(np.bincount(symbols, minlength=size)))
        self.levels: list[tuple[int, Bits, int]] = []
        for shift in reversed(range(max(1, size.bit_length()))):
            ones = (left >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(ones), int((~ones).sum())))
            left = np.concatenate([left[~ones], left[ones]])
        every = np.arange(size)
        self.begins = self._descend(every, np.zeros(size, np.int64))
        self.half = (longest + 1) // 2
        runs = np.zeros(len(symbols), np.uint64)
        for i in range(self.half):
            runs = mix(runs + np.append(symbols[i:], np.zeros(min(i, len(symbols)), symbols.dtype)).astype(np.uint64))
        runs = runs[self.order]
        low = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
        by_run = np.argsort(runs[low], kind="stable")
        self.runs, self.low, self.high = runs[low][by_run], low[by_run], np.append(low[1:], len(runs))[by_run]

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at

    def search(self, patterns: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """For each row of symbols, the range of ``order`` that holds all its occurrences, by backward search.

        A search ends where fewer than ``least`` are left; its range is then one of fewer than that.
        """
        rest = patterns.shape[1] - self.half
        run = np.zeros(len(patterns), np.uint64)
        for column in range(rest, patterns.shape[1]):
            run = mix(run + patterns[:, column].astype(np.uint64))
        at = np.minimum(np.searchsorted(self.runs, run), len(self.runs) - 1)
        known = self.runs[at] == run
        low, high = np.where(known, self.low[at], 0), np.where(known, self.high[at], 0)
        for column in range(rest - 1, -1, -1):
            left = np.flatnonzero(high - low >= least)
            symbol = patterns[left, column]
            start = self.smaller[symbol] - self.begins[symbol]
            low[left], high[left] = start + self._descend(symbol, low[left]), start + self._descend(symbol, high[left])
        return low, high
