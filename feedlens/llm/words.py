"""Words of whole Arrow batches as flat numpy arrays.

A word is a maximal run of bytes other than the space and the five ASCII
controls tab to carriage return. Texts are taken as UTF-8 bytes, so every other
character belongs to a word. Null texts have no words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are handled in groups of about this many bytes, so that the working
# arrays stay small; one longer text makes a group of its own.
GROUP_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = np.asarray(x, np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Give back what Arrow and numpy have no more use for. A worker outlives its task, and would keep it from all others on the machine.

    numpy's arrays come from the C library, which keeps many megabytes of freed ones; glibc can be told not to.
    """
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


_BYTE_VALUE = mix(np.arange(256))
_position_factor = mix(np.arange(1 << 10) + (1 << 20)) | np.uint64(1)


def _factors(n: int) -> np.ndarray:
    global _position_factor
    if n > len(_position_factor):
        _position_factor = mix(np.arange(2 * n) + (1 << 20)) | np.uint64(1)
    return _position_factor


class Words(NamedTuple):
    """hashes: 64 bits per word; starts, ends: byte positions in data; first: index of
    each text's first word, with the total at the end."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts one after the other, and where each begins."""
    texts = pa.array([""], pa.large_string()).slice(0, 0) if len(texts) == 0 else texts.cast(pa.large_string())
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def groups(texts: pa.Array, most: int = GROUP_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about ``most`` bytes, each with its first row's index."""
    _, offsets = text_bytes(texts)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most, "right")) - 1)
        yield begin, texts.slice(begin, end - begin)
        begin = end


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """All words of the texts with a 64-bit hash each; ``lower`` folds A-Z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, starts, np.zeros(len(offsets), np.int64), data)
    # A word ends at the next white space, or where the next text begins.
    stops = inside.copy()
    stops[1:] = inside[:-1] & (~inside[1:] | begins[1:])
    stops[0] = False
    ends = np.flatnonzero(stops)
    lengths = ends - starts
    chars = data[np.flatnonzero(inside)]
    at = np.cumsum(lengths) - lengths
    place = np.arange(len(chars)) - np.repeat(at, lengths)
    sums = np.add.reduceat(_BYTE_VALUE[chars] * _factors(int(lengths.max()))[place], at)
    return Words(mix(sums ^ lengths.astype(np.uint64)), starts, ends, np.searchsorted(starts, offsets), data)


def whole_runs(words: Words, n: int) -> np.ndarray:
    """Whether the run of ``n`` words that begins at each word ends in the same text."""
    return np.arange(len(words.hashes)) + n <= np.repeat(words.first[1:], np.diff(words.first))


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``n`` words that begins at each word, and whether it ends in the same text."""
    total = len(words.hashes)
    out, done, block, size = np.zeros(total, np.uint64), 0, words.hashes, 1
    while done < n:
        if n & size:
            out[:max(total - done, 0)] = mix(out[:max(total - done, 0)] + block[done:])
            done += size
        if done == n:
            break
        longer = block.copy()
        longer[:max(total - size, 0)] = mix(block[:max(total - size, 0)] * np.uint64(3) + block[size:])
        block, size = longer, 2 * size
    return out, whole_runs(words, n)
