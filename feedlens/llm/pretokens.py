"""Pre-tokenisation of whole Arrow batches for byte-level BPE, without a regex.

The split rule is the usual one of byte-level vocabularies: English
contractions; runs of letters, of digits or of other signs, each with one
leading space; and white space, whose last character stays apart when more text
follows. Each character is a symbol, and each symbol maps the eight states of a
small automaton to states. Such maps can be composed, and composition is
associative, so the state before every character comes from a blocked prefix scan
over the whole batch instead of a loop over characters.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import regex

from feedlens.llm.words import text_bytes

# States: what the text so far ends in.
FRESH, LETTERS, DIGITS, SIGNS, SPACES, JOIN, ONE_LEFT, TWO_LEFT = range(8)
# Symbols: a character's class, with what follows it taken in. BREAK is white space that
# ends a run before more text; LEAD is a space there, which joins what follows; SHORT and
# LONG are apostrophes before s, t, m, d and before re, ve, ll.
LETTER, DIGIT, SIGN, SPACE, BREAK, LEAD, SHORT, LONG = range(8)

_NEXT = np.array([
    # FRESH     LETTERS   DIGITS    SIGNS    SPACES    JOIN     ONE_LEFT  TWO_LEFT
    [LETTERS, LETTERS, LETTERS, LETTERS, LETTERS, LETTERS, FRESH, ONE_LEFT],  # LETTER
    [DIGITS] * 8,                                                             # DIGIT
    [SIGNS] * 8,                                                              # SIGN
    [SPACES] * 8,                                                             # SPACE
    [FRESH] * 8,                                                              # BREAK
    [JOIN] * 8,                                                               # LEAD
    [ONE_LEFT, ONE_LEFT, ONE_LEFT, SIGNS, ONE_LEFT, SIGNS, ONE_LEFT, ONE_LEFT],  # SHORT
    [TWO_LEFT, TWO_LEFT, TWO_LEFT, SIGNS, TWO_LEFT, SIGNS, TWO_LEFT, TWO_LEFT],  # LONG
], np.uint8)

# Where a symbol read in a state does not begin a new piece.
_GOES_ON = np.zeros((8, 8), bool)
_GOES_ON[LETTER, [LETTERS, JOIN, ONE_LEFT, TWO_LEFT]] = True
_GOES_ON[DIGIT, [DIGITS, JOIN]] = True
_GOES_ON[SIGN, [SIGNS, JOIN]] = True
_GOES_ON[SPACE, SPACES] = True
_GOES_ON[SHORT, [SIGNS, JOIN]] = True
_GOES_ON[LONG, [SIGNS, JOIN]] = True
_BEGINS = (~_GOES_ON).tobytes().ljust(256, b"\0")


@cache
def _classes() -> np.ndarray:
    """LETTER, DIGIT, SPACE or SIGN for each code point."""
    table = np.full(0x110000, SIGN, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (r"\s+", SPACE)):
        for m in regex.finditer(pattern, every):
            table[ord(m[0][0]):ord(m[0][-1]) + 1] = kind
    table[0xD800:0xE000] = SIGN
    return table


def _look_up(table: bytes, index: np.ndarray) -> np.ndarray:
    """Entries of a table of 256 bytes; translate is several times as fast as indexing."""
    return np.frombuffer(index.tobytes().translate(table), np.uint8)


@cache
def _monoid() -> tuple[bytes, bytes, bytes, np.ndarray]:
    """All maps that symbols can compose to, 15 of them, as tables of 256 bytes: the state
    that each leads to from FRESH, the composition of map a and map b at 16 a + b, the map
    of each symbol in a running text, and as an array that at the start of a text."""
    maps = {tuple(range(8)): 0}
    single = [tuple(map(int, row)) for row in _NEXT]
    opening = [(row[FRESH],) * 8 for row in single]
    for m in single + opening:
        maps.setdefault(m, len(maps))
    todo = list(maps)
    while todo:
        a = todo.pop()
        for b in list(maps):
            for c in (tuple(b[x] for x in a), tuple(a[x] for x in b)):
                if c not in maps:
                    maps[c] = len(maps)
                    todo.append(c)
    compose = np.zeros((16, 16), np.uint8)
    for a, i in maps.items():
        for b, k in maps.items():
            compose[i, k] = maps[tuple(b[x] for x in a)]
    return (bytes(m[FRESH] for m in maps).ljust(256, b"\0"), compose.tobytes(),
            bytes(maps[m] for m in single).ljust(256, b"\0"), np.array([maps[m] for m in opening], np.uint8))


def _scan(maps: np.ndarray, block: int = 64) -> np.ndarray:
    """The composition of all maps up to and including each."""
    compose = _monoid()[1]
    n = len(maps)
    if n <= block:
        out = maps.copy()
        for i in range(1, n):
            out[i] = compose[16 * int(out[i - 1]) + int(maps[i])]
        return out
    rows = -(-n // block)
    cells = np.zeros(rows * block, np.uint8)
    cells[:n] = maps
    cells = np.ascontiguousarray(cells.reshape(rows, block).T)
    for i in range(1, block):
        cells[i] = _look_up(compose, cells[i - 1] << 4 | cells[i])
    before = np.zeros(rows, np.uint8)
    before[1:] = _scan(cells[-1], block)[:-1]
    return _look_up(compose, before << 4 | cells).reshape(block, rows).T.ravel()[:n]


def piece_starts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte positions at which pieces begin, the texts' bytes, and the texts' own offsets."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int64), data, offsets
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    symbols = np.full(len(points) + 2, SPACE, np.uint8)
    symbols[:-2] = _classes()[points]
    first = np.searchsorted(lead, offsets[:-1][np.diff(offsets) > 0])
    last = np.zeros(len(points), bool)
    last[first[1:] - 1] = True
    last[-1] = True
    kind = symbols[:-2]
    ends_run = (kind == SPACE) & (symbols[1:-1] != SPACE) & ~last
    marks = np.flatnonzero((points == ord("'")) & ~last)
    kind[ends_run] = np.where(points[ends_run] == 0x20, LEAD, BREAK)
    if len(marks):
        a = points[marks + 1]
        kind[marks[np.isin(a, [ord(c) for c in "stmd"])]] = SHORT
        marks = marks[(marks + 2 < len(points)) & ~last[marks + 1]]
        a, b = points[marks + 1], points[marks + 2]
        two = np.zeros(len(marks), bool)
        for x, y in ("re", "ve", "ll"):
            two |= (a == ord(x)) & (b == ord(y))
        kind[marks[two]] = LONG
    leads_to, _, running, opening = _monoid()
    maps = _look_up(running, kind).copy()
    maps[first] = opening[kind[first]]
    state = np.full(len(points), FRESH, np.uint8)
    state[1:] = _look_up(leads_to, _scan(maps)[:-1])
    begins = _look_up(_BEGINS, kind << 3 | state).astype(bool)
    begins[first] = True
    return lead[begins], data, offsets


def pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All pieces in order as binary values, and the index of each text's first, with the total at the end."""
    starts, data, offsets = piece_starts(texts)
    ends = np.append(starts, len(data)).astype(np.int64)
    values = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return values, np.searchsorted(starts, offsets)
