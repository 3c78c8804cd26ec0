"""Spelling variants: words that differ by one character from a far more frequent word.

The vocabulary is dealt to blocks of words that can be near each other, each block in sorted order. All words of a block
are compared with the sorted list at once: the rows of the edit matrix belong to prefixes, so words
that follow each other reuse the rows of the prefix they share, and a range of words is left as soon as its prefix is more than
one edit away.

Of two words that differ by one edit, what stands before and after it is equal. A block holds the words that
agree outside a stretch of positions, and finds the pairs whose edit lies inside it. Stretches are halved until no
block is too large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.session import new_work_dir

SHORTEST = 7
FEWEST = 2
# A form is at least so many times as frequent as its variants.
TIMES = 10
BLOCK_WORDS = 20_000
CHUNK_WORDS = 40_000

LETTERS = "A-Za-zÀ-ÿ"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FAR = np.int8(2)


def letter_runs(text: Column, shortest: int = SHORTEST) -> Column:
    """The maximal runs of at least so many Latin letters in a text; A-Z become small."""
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return F.transform(runs, lambda x: F.translate(x, _CAPITALS, _CAPITALS.lower()))


# ---------------------------------------------------------------- one sorted list

def near_pairs(words: list[str], block: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b) of all words of one block with exactly one edit between them, at a position from ``begin`` to before ``end``.

    ``words`` are sorted within each block and differ there.
    """
    n = len(words)
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    length = np.fromiter(map(len, words), np.int64, n)
    at = np.cumsum(length) - length
    shared = np.full(n, -1)  # prefix shared with the word before; -1 begins a block
    shared[1:][block[1:] == block[:-1]] = 0
    same = np.flatnonzero(shared == 0)
    while len(same):
        depth = shared[same]
        same = same[depth < np.minimum(length[same], length[same - 1])]
        same = same[chars[at[same] + shared[same]] == chars[at[same - 1] + shared[same]]]
        shared[same] += 1
    # Every word goes down from the whole range of its block. near: edits between the range's prefix and its own
    # prefixes that are one shorter, as long, and one longer.
    starts = np.flatnonzero(shared < 0)
    word, low = np.arange(n), np.repeat(starts, np.diff(np.append(starts, n)))
    high = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n)))
    near = np.tile(np.array([[2], [0], [1]], np.int8), n)
    equal, found = np.zeros(n, np.int64), []
    depth = 0
    while len(word):
        # The words of a range that have another character next, or none, begin where the shared prefix is that short.
        edges = np.flatnonzero(shared <= depth)
        first, last = np.searchsorted(edges, low), np.searchsorted(edges, high)
        parent = np.repeat(np.arange(len(word)), last - first)
        edge = np.arange(len(parent)) + np.repeat(first - np.cumsum(last - first) + (last - first), last - first)
        low, high = edges[edge], np.append(edges, n)[edge + 1]
        longer = length[low] > depth
        parent, low, high = parent[longer], low[longer], high[longer]
        word, old, equal = word[parent], near[:, parent], equal[parent]
        char = chars[at[low] + depth]
        depth += 1
        near = np.full_like(old, _FAR)
        for k in range(3):
            own = depth + k - 1  # length of the word's own prefix
            inside = own <= length[word]
            differs = chars[np.minimum(at[word] + max(own - 1, 0), len(chars) - 1)] != char
            best = old[k] + differs if own else np.full(len(word), _FAR)
            if k < 2:
                best = np.minimum(best, old[k + 1] + 1)
            if k:
                best = np.minimum(best, near[k - 1] + 1)
            near[k] = np.where(inside, np.minimum(best, _FAR), _FAR)
        equal = np.where(near[1] == 0, depth, equal)
        over = length[word] - depth + 1
        ended = np.flatnonzero((length[low] == depth) & (over >= 0) & (over <= 2))
        ended = ended[near[over[ended], ended] == 1]
        place = np.minimum(equal[ended], np.minimum(length[word[ended]], depth) - 1)
        ended = ended[(begin[word[ended]] <= place) & (place < end[word[ended]])]
        found.append((word[ended], low[ended]))
        alive = near.min(axis=0) < _FAR
        word, low, high, near, equal = word[alive], low[alive], high[alive], near[:, alive], equal[alive]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


NEAR_DDL = "word string, n_near bigint, form string, form_n bigint"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of sorted blocks that has near words there: their number, and the most frequent of them."""
    def searched(rows: pa.Table) -> pa.RecordBatch:
        block, n, least, begin, end = (rows[c].to_numpy() for c in ("block", "n", "least", "begin", "end"))
        words = rows["word"].combine_chunks()
        a, b = near_pairs(words.to_pylist(), block, begin, end)
        length = pc.utf8_length(words).to_numpy()
        # Two words of the greater length belong to another block.
        order = np.lexsort((b, -n[b], a))
        order = order[np.minimum(length[a], length[b])[order] == least[a[order]]]
        a, b = a[order], b[order]
        first = np.flatnonzero(np.append(True, a[1:] != a[:-1])[:len(a)])
        return pa.record_batch([words.take(pa.array(a[first])), np.diff(np.append(first, len(a))), words.take(pa.array(b[first])), n[b[first]]],
                               ["word", "n_near", "form", "form_n"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= CHUNK_WORDS:
            rows = pa.Table.from_batches(held)
            block = rows["block"].to_numpy()
            whole = int(np.flatnonzero(block != block[-1])[-1]) + 1 if block[0] != block[-1] else 0
            if whole:
                yield searched(rows.slice(0, whole))
            held = rows.slice(whole).to_batches()
            size = len(rows) - whole
    if size:
        yield searched(pa.Table.from_batches(held))


# ---------------------------------------------------------------- the whole vocabulary

def _halved(rows: DataFrame) -> DataFrame:
    """``rows`` in two blocks each: one for either half of the stretch from ``begin`` to ``end`` of words of ``least`` characters or one more."""
    middle = F.expr("(begin + end + 1) div 2").cast("int")
    halves = F.array(F.struct(F.col("begin"), middle.alias("end")), F.struct(middle.alias("begin"), F.col("end")))
    cut = rows.select("word", "n", "least", F.explode(halves).alias("part")).select("word", "n", "least", "part.*").where("begin < end")
    return cut.withColumn("block", F.xxhash64("least", "begin", "end", F.expr("left(word, begin)"), F.expr("right(word, least - end)")))


def _blocks(words: DataFrame, folder: str) -> DataFrame:
    """Every word in all blocks where it can have near words. Blocks above ``BLOCK_WORDS`` are divided further, down to single positions."""
    spark = words.sparkSession
    both = F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("least")
    rows = _halved(words.select("word", "n", both).where(F.col("least") >= SHORTEST).selectExpr("*", "0 as begin", "least as end"))
    done = None
    for i in range(64):
        large = rows.where("end - begin > 1").groupBy("block").count().where(F.col("count") > BLOCK_WORDS).select("block")
        large.write.parquet(f"{folder}/large-{i}")
        large = spark.read.schema("block bigint").parquet(f"{folder}/large-{i}")
        if large.isEmpty():
            break
        small = rows.join(large, "block", "left_anti").select(*rows.columns)
        done = small if done is None else done.unionByName(small)
        rows = _halved(rows.join(large, "block", "left_semi"))
    return rows if done is None else done.unionByName(rows)


def _roots(forms: DataFrame, longest: int, folder: str) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Each step doubles the reach; ``longest`` bounds the chains."""
    links = forms.select("word", F.col("form").alias("root"))
    for i in range(max(longest - 1, 0).bit_length()):
        later = links.select(F.col("word").alias("via"), F.col("root").alias("end"))
        joined = links.join(later, F.col("root") == F.col("via"), "left").select("word", F.coalesce("end", "root").alias("root"))
        joined.write.parquet(f"{folder}/roots-{i}")
        links = forms.sparkSession.read.schema("word string, root string").parquet(f"{folder}/roots-{i}")
    return links


def group_spellings(words: DataFrame) -> DataFrame:
    """Each word's more frequent form, if it is a variant of one, and the root that its chain of forms leads to.

    ``words`` has ``word`` and its occurrences ``n``; rows of one word are added up, nulls and other columns are left out. Words of
    fewer than ``SHORTEST`` characters or ``FEWEST`` occurrences aren't considered. Returns word, form, root, n, n_near (words with one
    character inserted, deleted or replaced) and form_n. A form is the most frequent near word (ties: the first in
    code-point order) if it is ``TIMES`` as frequent; else it is null and the word its own root.
    """
    spark, folder = words.sparkSession, new_work_dir(words.sparkSession, "spelling")
    counted = words.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.sum("n").cast("bigint").alias("n")).where(F.col("n") >= FEWEST)
    counted.write.parquet(f"{folder}/words")
    counted = spark.read.schema("word string, n bigint").parquet(f"{folder}/words")
    blocks = _blocks(counted, folder).select("block", "word", "n", "least", "begin", "end")
    found = blocks.repartition("block").sortWithinPartitions("block", "word").mapInArrow(_scan, NEAR_DDL)
    rows = counted.selectExpr("word", "n", "0L as n_near", "null as best").unionByName(
        found.selectExpr("word", "null as n", "n_near", "struct(-form_n as less, form) as best"))
    near = rows.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    near = near.withColumn("form_n", F.when(-F.col("best.less") >= F.col("n") * TIMES, -F.col("best.less")))
    near.select("word", "n", "n_near", "form_n", F.when(F.col("form_n").isNotNull(), F.col("best.form")).alias("form")).write.parquet(f"{folder}/near")
    near = spark.read.schema("word string, n bigint, n_near bigint, form_n bigint, form string").parquet(f"{folder}/near")
    most = counted.agg(F.max("n")).first()[0] or 1
    roots = _roots(near.where("form is not null"), len(str(most)), folder)
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
