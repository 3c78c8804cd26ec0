"""Sets of word shingles of whole texts, as 52-bit hashes, and PartEnum signatures of them."""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedlens.llm.words import groups, mix, shingles, split_words

# A set's row number takes the upper 12 bits, so that one sort puts all sets of a group in order.
ROWS = 1 << 10
HASH_BITS = np.uint64(52)


class Sets(NamedTuple):
    """Distinct hashes of all sets, ascending in each; first: where each set's begin, with the total at the end."""

    hashes: np.ndarray
    first: np.ndarray


def _sets(texts: pa.Array, n: int) -> Sets:
    words = split_words(texts, lower=True)
    found, whole = shingles(words, n)
    counts = np.diff(words.first)
    row = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    # A text of fewer words has all its words as its one shingle.
    for k in range(1, n):
        if len(short := words.first[:-1][counts == k]):
            found[short], whole[short] = shingles(words, k)[0][short], True
    keys = np.sort(row[whole] << HASH_BITS | found[whole] >> np.uint64(12))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    first = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << HASH_BITS)
    return Sets(keys & np.uint64((1 << 52) - 1), first)


def shingle_sets(texts: pa.Array, n: int):
    """The texts' sets, group by group: first row, last row and sets."""
    for begin, group in groups(texts):
        for a in range(0, len(group), ROWS - 1):
            part = group.slice(a, ROWS - 1)
            yield begin + a, begin + a + len(part), _sets(part, n)


def intersections(left: Sets, right: Sets) -> np.ndarray:
    """How many hashes the n-th set of one has in common with the n-th of the other."""
    rows = np.arange(len(left.first) - 1, dtype=np.uint64) << HASH_BITS
    keys = np.sort(np.concatenate([np.repeat(rows, np.diff(s.first)) | s.hashes for s in (left, right)]))
    return np.bincount((keys[1:][keys[1:] == keys[:-1]] >> HASH_BITS).astype(int), minlength=len(rows))


def sketches(sets: Sets, most: int = 1 << 40) -> tuple[np.ndarray, np.ndarray]:
    """A sketch of each set: for each of its slots, whether an odd number of hashes falls in it.

    A set has at least as many slots as hashes: a power of two, from 64 to ``most``. Returns the slots as
    64-bit words, and where each set's begin. The halves of a sketch combined by exclusive or are the sketch of half the
    size. Two sketches of one size differ in no more bits than their sets in hashes.
    """
    sizes = np.diff(sets.first)
    slots = np.minimum(64 << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64), most)
    first = np.append(0, np.cumsum(slots))
    at = np.repeat(first[:-1], sizes) + (sets.hashes.astype(np.int64) & np.repeat(slots - 1, sizes))
    odd = np.bincount(at, minlength=first[-1]).astype(np.uint8) & 1
    return np.packbits(odd).view("<i8"), first // 64


def digests(sets: Sets) -> np.ndarray:
    """64 bits for each set that depend on all its hashes."""
    total = np.append(np.uint64(0), np.cumsum(mix(sets.hashes)))
    return (total[sets.first[1:]] - total[sets.first[:-1]]).view(np.int64)


class Bands:
    """Size bands for sets that are similar if 100 * intersection >= percent * union.

    Similar sets lie in one band or in two that adjoin. ``most[b]`` is how many hashes two similar
    sets of sizes up to band b's largest may differ in.
    """

    def __init__(self, percent: int, largest: int) -> None:
        self.percent, low = percent, [1]
        while low[-1] <= largest:
            low.append(max(low[-1], low[-1] * 100 * 100 // percent**2) + 1)
        low.append(max(low[-1], low[-1] * 100 * 100 // percent**2) + 1)
        self.low = np.array(low)
        self.most = (100 - percent) * 2 * (self.low[1:] - 1) // (100 + percent)

    def differ(self, sizes: np.ndarray, band: np.ndarray) -> np.ndarray:
        """How many hashes a set of each size and a similar one, neither above its band's largest size, may differ in."""
        other = np.minimum(sizes * 100 // self.percent, self.low[band + 1] - 1)
        return (100 - self.percent) * (sizes + other) // (100 + self.percent)


def signatures(sets: Sets, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures and the index of the set that each belongs to.

    For a band, the domain of hashes is dealt into groups of ``PARTS`` parts. Similar sets
    differ in few enough hashes that in some group at most ``SKIPPED`` parts differ; so they share a
    signature over one choice of its other parts. A set has signatures for its band, and for the
    next if that can hold a similar set.

    A choice of empty parts tells nothing, and is shared by many sets. But similar sets agree in more
    parts than one: in all but the hashes that they can differ in, which a set's own size limits further than its
    band does, and some groups are added to those needed. A set with fewer empty parts than that agrees
    in a full one too, so its empty choices are left out and no pair is lost.
    """
    sizes = np.diff(sets.first)
    bands = Bands(percent, int(sizes.max(initial=1)))
    own = np.searchsorted(bands.low, sizes, "right") - 1
    out = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for step in (0, 1):
        band = own + step
        reach = (sizes > 0) & ((step == 0) | (sizes * 100 // percent >= bands.low[band]))
        for skipped in (0, 1):
            rows = np.flatnonzero(reach & (np.minimum(bands.most[band], 1) == skipped))
            if len(rows):
                found, row = _choices(sets, rows, band[rows], bands, skipped)
                out[0].append(found)
                out[1].append(row)
    return np.concatenate(out[0]), np.concatenate(out[1])


PARTS = 2


def _choices(sets: Sets, rows: np.ndarray, band: np.ndarray, bands: Bands, skipped: int) -> tuple[np.ndarray, np.ndarray]:
    needed = bands.most[band] // (skipped + 1) + 1
    n_groups = needed + skipped * (1 + needed // 16)
    base = np.cumsum(n_groups) - n_groups
    sizes = sets.first[rows + 1] - sets.first[rows]
    at = np.arange(sizes.sum()) + np.repeat(sets.first[rows] - (np.cumsum(sizes) - sizes), sizes)
    hashes = sets.hashes[at]
    # By the upper 32 bits, so the parts of a set ascend with its hashes.
    part = ((hashes >> np.uint64(20)) * np.repeat(n_groups * PARTS, sizes).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    cell = part + np.repeat(base * PARTS, sizes)
    begins = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    content = np.zeros(int(n_groups.sum()) * PARTS, np.uint64)
    content[cell[begins]] = np.add.reduceat(mix(hashes), begins)
    content = content.reshape(-1, PARTS)
    owner = np.repeat(np.arange(len(rows)), n_groups)
    empty = np.bincount(owner, (content == 0).sum(1), len(rows))
    with_empty = empty >= n_groups * PARTS - bands.differ(sizes, band)
    group = np.arange(len(owner)) - base[owner]
    name = mix((band[owner] << 32 | group).astype(np.uint64))
    found, row = [], []
    for i, choice in enumerate(combinations(range(PARTS), PARTS - skipped)):
        value = np.zeros(len(owner), np.uint64)
        for part_no in choice:
            value = mix(value + content[:, part_no])
        keep = (content[:, choice] != 0).any(1) | with_empty[owner]
        found.append(mix(value + name + np.uint64(i))[keep])
        row.append(rows[owner[keep]])
    return np.concatenate(found), np.concatenate(row)
