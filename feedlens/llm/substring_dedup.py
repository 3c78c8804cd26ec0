"""Removal of word sequences that an earlier document has too, with an FM-index for each shard.

A window is ``WINDOW`` consecutive words. Each belongs to the shard that its rarest-looking run of ``SEED`` words names,
so equal windows meet in one shard, and each part of a document is streamed past one index only. Windows
whose seed occurs in one document alone are left out before anything is moved. Equal passages are put
together before they are indexed; so a passage that very many documents share is indexed once. Where the
passages of one seed are too many for a shard, as those around a frequent line, their windows are
put together and dealt one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedlens.llm.columns import with_others
from feedlens.llm.fm_index import FmIndex
from feedlens.llm.shuffles import free_shuffles
from feedlens.llm.words import Words, groups, mix, shingles, split_words, whole_runs
from feedlens.session import new_work_dir

WINDOW = 13
SEED = 4
# Seeds of more documents than this name a shard only where a window has no other.
COMMON = 200
# Sets of seeds have one bit for each of so many slots: 16 MB.
SLOT_BITS = 27
SHARD_WORDS = 1_000_000
PASSAGES_DDL = "passage bigint, seed bigint, doc bigint, begin int, words array<int>"


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row; shorter at the end."""
    out, size = values, 1
    while size < width:
        step = min(size, width - size)
        out = np.append(np.minimum(out[:-step], out[step:]), out[-step:]) if len(out) > step else out
        size += step
    return out


def _seeds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the run at each word, and where whole windows begin."""
    return shingles(words, SEED)[0], whole_runs(words, WINDOW)


def _in(bits: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    slot = seeds >> np.uint64(64 - SLOT_BITS)
    return bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1


def _slots(seeds: DataFrame) -> np.ndarray:
    word = F.shiftrightunsigned("seed", 64 - SLOT_BITS + 6)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - SLOT_BITS}) & 63 as int))")
    table = seeds.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << (SLOT_BITS - 6), np.uint64)
    out[np.asarray(table["word"])] = np.asarray(table["bits"]).view(np.uint64)
    return out


def _seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct pairs of seed and document."""
    for batch in batches:
        ids = np.asarray(batch.column(0))
        for begin, group in groups(batch.column(1)):
            words = split_words(group)
            seeds, whole = _seeds(words)
            row = np.repeat(np.arange(len(group)), np.diff(words.first))[whole]
            chosen = _lowest(seeds, WINDOW - SEED + 1)[whole]
            new = np.append(True, (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1]))[:len(row)]
            yield pa.RecordBatch.from_arrays([pa.array(chosen[new].view(np.int64)), pa.array(ids[begin + row[new]])], ["seed", "doc"])


def _passages(sent) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, common = sent.value
        top = np.uint64(1 << 63)
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for begin, group in groups(batch.column(1)):
                words = split_words(group)
                seeds, whole = _seeds(words)
                width = WINDOW - SEED + 1
                at = np.flatnonzero(whole)
                at = at[_in(shared, _lowest(seeds, width)[at])]
                if not len(at):
                    continue
                name = _lowest(np.where(_in(common, seeds), seeds | top, seeds & ~top), width)[at]
                row = np.searchsorted(words.first, at, "right") - 1
                new = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (name[1:] != name[:-1]) | (row[1:] != row[:-1])))
                first, sizes = at[new], np.diff(np.append(new, len(at))) + WINDOW - 1
                ends = np.cumsum(sizes)
                inner = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
                taken = words.hashes[np.repeat(first, sizes) + inner]
                digest = mix(np.add.reduceat(mix(taken + mix(inner)), ends - sizes) + sizes.astype(np.uint64))
                yield pa.RecordBatch.from_arrays([
                    pa.array(digest.view(np.int64)), pa.array(name[new].view(np.int64)), pa.array(ids[begin + row[new]]),
                    pa.array((first - words.first[row[new]]).astype(np.int32)),
                    pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), (taken >> np.uint64(32)).astype(np.uint32).view(np.int32))],
                    ["passage", "seed", "doc", "begin", "words"])

    return run


def _earliest(table: pa.Table) -> pa.Table:
    """For each passage of a shard, the lowest document that holds each of its windows."""
    lists = table["words"].combine_chunks()
    sizes = np.asarray(lists.value_lengths())
    values = np.unique(np.asarray(lists.flatten()), return_inverse=True)[1] + 1
    # Passages are parted by 0, which no window holds.
    text = np.insert(values, np.cumsum(sizes), 0)
    index = FmIndex(text, WINDOW)
    windows = sizes - WINDOW + 1
    first = np.cumsum(sizes + 1) - sizes - 1
    begins = np.arange(windows.sum()) + np.repeat(first - (np.cumsum(windows) - windows), windows)
    docs = np.repeat(np.asarray(table["doc"]), sizes + 1)[index.order]
    out = np.repeat(np.asarray(table["doc"]), windows)
    for a in range(0, len(begins), 100_000):
        # Every window is found where it stands; only those found elsewhere too can be in a lower document.
        low, high = index.search(text[begins[a:a + 100_000, None] + np.arange(WINDOW)], least=2)
        again = np.flatnonzero(high - low > 1)
        distinct, one, at = np.unique(low[again], return_index=True, return_inverse=True)
        bounds = np.column_stack([distinct, high[again][one]]).ravel()
        out[a + again] = np.minimum.reduceat(np.append(docs, docs[-1:]), bounds)[::2][at]
    return pa.table({"passage": table["passage"], "earliest": pa.ListArray.from_arrays(np.cumsum([0, *windows]).astype(np.int32), out)})


def _together(passages: DataFrame) -> DataFrame:
    """Each distinct passage once, with the lowest document that holds it."""
    return passages.groupBy("passage").agg(F.min("doc").alias("doc"), F.min("seed").alias("seed"), F.first("words").alias("words"))


def _windows(passages: DataFrame) -> DataFrame:
    """Each window of the passages as a passage of its own, which names its own shard."""
    parts = F.expr(f"transform(sequence(0, size(words) - {WINDOW}), i -> slice(words, i + 1, {WINDOW}))")
    windows = passages.select("doc", "begin", F.posexplode(parts).alias("at", "words"))
    digest = F.xxhash64("words")
    return windows.select(digest.alias("passage"), digest.alias("seed"), "doc", F.expr("begin + at").alias("begin"), "words")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``text`` reduced to the words kept, joined by one space, and with ``n_words`` and ``n_removed``.

    A word goes if it lies in a window that a document with a smaller id has as well; all windows are those of the
    documents as given. Words are parted by white space and otherwise compared as they are. Null texts have none.
    Rows with a null id neither lose words nor cause others to. Rows with one id are taken as one document,
    and each loses what any of them repeats. Columns of ``docs`` named n_words or n_removed are replaced.
    """
    return with_others(docs, [doc_id, text], lambda given: _remove(given, doc_id, text))


def _remove(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    spark = docs.sparkSession
    folder = new_work_dir(spark, "repeats")
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("bigint").alias("doc"), F.col(text).alias("text"))
    texts.mapInArrow(_seed_rows, "seed bigint, doc bigint").groupBy("seed").agg(
        F.min("doc").alias("low"), F.max("doc").alias("high"), F.count("*").alias("n")).where("low < high").select("seed", "n").write.parquet(f"{folder}/seeds")
    seeds = spark.read.parquet(f"{folder}/seeds")
    free_shuffles(spark)
    sent = spark.sparkContext.broadcast((_slots(seeds), _slots(seeds.where(F.col("n") > COMMON))))
    texts.mapInArrow(_passages(sent), PASSAGES_DDL).write.parquet(f"{folder}/passages")
    passages = spark.read.parquet(f"{folder}/passages")
    _together(passages).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    distinct.groupBy("seed").agg(F.sum(F.size("words")).alias("n")).where(F.col("n") > SHARD_WORDS).select("seed").write.parquet(f"{folder}/heavy")
    heavy = spark.read.parquet(f"{folder}/heavy")
    _windows(passages.join(heavy, "seed", "left_semi")).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    passages = passages.join(heavy, "seed", "left_anti").unionByName(windows)
    distinct = distinct.join(heavy, "seed", "left_anti").unionByName(_together(windows))
    free_shuffles(spark)
    shards = (distinct.agg(F.sum(F.size("words"))).first()[0] or 0) // SHARD_WORDS + 1
    found = (distinct.withColumn("shard", F.pmod(F.xxhash64("seed"), F.lit(shards))).groupBy("shard")
             .applyInArrow(_earliest, "passage bigint, earliest array<bigint>"))
    repeated = (passages.select("passage", "doc", "begin").join(found, "passage")
                .select("doc", F.expr("transform(filter(transform(earliest, (x, i) -> if(x < doc, i, -1)), i -> i >= 0), i -> i + begin)").alias("at"))
                .where("size(at) > 0").groupBy("doc").agg(F.flatten(F.collect_list("at")).alias("_at")))
    repeated.write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    free_shuffles(spark)

    @arrow_udf("struct<text: string, n_words: bigint, n_removed: bigint>")
    def keep(given: pa.Array, starts: pa.Array) -> pa.Array:
        out, n, removed = [], [], []
        for begin, group in groups(given):
            words = split_words(group)
            raw = words.data.tobytes()
            for row, own in enumerate(starts.slice(begin, len(group))):
                a, b = words.first[row:row + 2]
                change = np.zeros(b - a + WINDOW + 1, int)
                if own.is_valid:
                    at = np.unique(np.asarray(own.values))
                    at = at[at + WINDOW <= b - a]
                    change[at] += 1
                    change[at + WINDOW] -= 1
                stay = np.flatnonzero(np.cumsum(change)[:b - a] == 0) + a
                out.append(b" ".join([raw[x:y] for x, y in zip(words.starts[stay].tolist(), words.ends[stay].tolist(), strict=True)]))
                n.append(int(b - a))
                removed.append(int(b - a) - len(stay))
        return pa.StructArray.from_arrays([pa.array(out, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array(removed, pa.int64())],
                                          ["text", "n_words", "n_removed"])

    joined = docs.join(repeated.withColumnRenamed("doc", "_doc"), docs[doc_id] == F.col("_doc"), "left").drop("_doc")
    kept = joined.withColumn("_kept", keep(F.coalesce(text, F.lit("")), "_at"))
    return kept.withColumn(text, F.col("_kept.text")).select("*", "_kept.n_words", "_kept.n_removed").drop("_kept", "_at")
