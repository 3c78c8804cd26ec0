"""Benchmark texts in documents, by greedy string tiling.

A document that shares a run of ``SHORTEST`` words with a benchmark text is tiled with it: the longest
run of words that both have, and that isn't taken yet, is marked in both, and so on. The share of the
benchmark text's words that are marked tells how much of it the document holds, in whatever order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import groups, mix, release_memory, shingles, split_words
from feedlens.llm.words_in import Wanted

SHORTEST = 5
# Benchmark texts are sent to the workers in blocks of about this many bytes.
BLOCK_BYTES = 16 << 20
OVERLAPS_DDL = "doc_id bigint, item_id bigint, n_words int, n_covered int, coverage double"


def tiles(test: np.ndarray, doc: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Greedy tiles of two sequences of word hashes, longest first: begin in one, begin in the other, length.

    For each length from the longest possible down, the rolling hashes (Karp-Rabin) of all unmarked runs are
    compared; equal ones are confirmed word by word. Of equal lengths the first in the document is taken.
    """
    factor = np.uint64(0x9E3779B97F4A7C15)
    powers = np.cumprod(np.full(max(len(test), len(doc)) + 1, factor))
    undo = np.uint64(pow(int(factor), -1, 1 << 64))
    back = np.cumprod(np.full(len(powers), undo))
    sums = [np.append(np.uint64(0), np.cumsum(x * powers[:len(x)])) for x in (test, doc)]
    free = [np.ones(len(test), bool), np.ones(len(doc), bool)]
    out = []
    for length in range(min(len(test), len(doc)), shortest - 1, -1):
        runs, begins = [], []
        for total, unmarked in zip(sums, free, strict=True):
            taken = np.append(0, np.cumsum(~unmarked))
            at = np.flatnonzero(taken[length:] == taken[:-length])
            begins.append(at)
            runs.append((total[at + length] - total[at]) * back[at])
        for j in np.flatnonzero(np.isin(runs[1], runs[0])):
            b = begins[1][j]
            if not free[1][b:b + length].all():
                continue
            for a in begins[0][runs[0] == runs[1][j]]:
                if free[0][a:a + length].all() and np.array_equal(test[a:a + length], doc[b:b + length]):
                    free[0][a:a + length] = free[1][b:b + length] = False
                    out.append((int(a), int(b), length))
                    break
    return out


def _overlaps(items: list[np.ndarray], item_ids: list[int], least: float):
    """For batches of (id, text): the items that each text covers to at least that share."""
    owner, seeds = [], []
    for i, words in enumerate(items):
        found, whole = shingles(_words(words), SHORTEST)
        seeds.append(found[whole])
        owner.append(np.full(int(whole.sum()), i))
    seeds, owner = np.concatenate([np.zeros(0, np.uint64), *seeds]), np.concatenate([np.zeros(0, int), *owner])
    order = np.argsort(seeds, kind="stable")
    seeds, owner = seeds[order], owner[order]
    distinct, begins = np.unique(seeds, return_index=True)
    ends = np.append(begins[1:], len(seeds))
    wanted = Wanted(distinct)

    def run(ids: pa.Array, texts: pa.Array) -> Iterator[tuple]:
        for first, group in groups(texts):
            words = split_words(group, lower=True)
            found, whole = shingles(words, SHORTEST)
            seed = wanted.find(found)
            seed[~whole] = -1
            hits = np.flatnonzero(seed >= 0)
            rows = np.searchsorted(words.first, hits, "right") - 1
            for row in np.unique(rows):
                at = hits[rows == row]
                doc_id = ids[first + int(row)].as_py()
                # Only runs of seeds can hold a tile. They are put together with a hash of its own after each.
                breaks = np.flatnonzero(np.diff(at) > SHORTEST) + 1
                parts = [np.append(words.hashes[x[0]:x[-1] + SHORTEST], mix(np.array([x[0]])))
                         for x in np.split(at, breaks)]
                text = np.concatenate(parts)
                for i in {int(o) for s in set(seed[at].tolist()) for o in owner[begins[s]:ends[s]]}:
                    covered = sum(t[2] for t in tiles(items[i], text))
                    if covered >= least * len(items[i]):
                        yield doc_id, item_ids[i], len(items[i]), covered, covered / len(items[i])

    return run


def _words(hashes: np.ndarray):
    from feedlens.llm.words import Words

    none = np.zeros(0, np.int64)
    return Words(hashes, none, none, np.array([0, len(hashes)]), none)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least: float = 0.6, doc_id: str = "doc_id",
                       text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """A row for each document and benchmark text of which it holds at least the share ``least``.

    Words are parted by white space, with A-Z folded to lower case. Null texts hold nothing. Benchmark texts of
    fewer than five words are never found. Repeated rows of either table give repeated
    results. The documents are read once for each block of the benchmark, and never moved.
    """
    items = benchmark.select(F.col(item_id).cast("bigint").alias("id"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    spark = docs.sparkSession

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(([r.text for r in rows], [r.id for r in rows]))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            texts, ids = sent.value
            words = split_words(pa.array(texts, pa.string()), lower=True)
            find = _overlaps(np.split(words.hashes, words.first[1:-1]) if texts else [], ids, least)
            for batch in batches:
                found = list(zip(*find(batch.column(0), batch.column(1)), strict=True)) or [()] * 5
                release_memory()
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(found, kinds, strict=True)],
                                                 ["doc_id", "item_id", "n_words", "n_covered", "coverage"])

        return docs.select(F.col(doc_id).cast("bigint"), F.col(text)).mapInArrow(run, OVERLAPS_DDL)

    return reduce(DataFrame.union, (search(b) for b in range(blocks)))
