"""Phrases of a corpus: words that stand together far more often than their parts would by chance.

The corpus is cut into shards, each with an index of both reading directions over its word ids. From a word's
range in the index, all phrases that have one word more on the left or right follow with their counts, so
phrases are found by growing shorter ones. Counts are added up over the shards after each length, and only phrases
that are frequent in the whole corpus are grown further. So there are three passes: words, pairs, and phrases of three words.

Words are told apart by 64-bit hashes, longer phrases by the hashes of their two longest parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.words import groups, mix, split_words, text_bytes
from feedlens.session import new_work_dir

LEAST = 10
COVERED = 50
TOP = 2_000
SHARD_WORDS = 1_000_000
# The set of frequent phrases takes so many bits for each; at most 256 MB, beyond which more phrases are counted in vain.
BITS_EACH = 16
MOST_BITS = 31

WORDS_DDL = "key bigint, lang string, word string, n bigint"
PHRASES_DDL = "a bigint, b bigint, n bigint"

# Phrases end at these characters, and words at spaces and tabs too. A-Z become small.
_BREAKS = b".,;:!?\n\v\f\r"
_CHARS = np.arange(256, dtype=np.uint8)
_CHARS[list(_BREAKS)] = ord("\n")
_CHARS[ord("A"):ord("Z") + 1] += 32


# The primes of the xxHash64 function.
_PRIMES = [np.uint64(x) for x in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)]


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def _hash(value: np.ndarray, seed: np.ndarray) -> np.ndarray:
    p1, p2, p3, p4, p5 = _PRIMES
    x = seed + p5 + np.uint64(8) ^ _turn(value * p2, 31) * p1
    x = _turn(x, 27) * p1 + p4
    x = (x ^ x >> np.uint64(33)) * p2
    x = (x ^ x >> np.uint64(29)) * p3
    return x ^ x >> np.uint64(32)


def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A key for each two keys, the same as that of Spark's ``xxhash64`` function."""
    return _hash(second, _hash(first, np.full(len(first), 42, np.uint64)))


class Side:
    """The Burrows-Wheeler transform of a sequence in the order of two symbols: the symbol before each row's place, and the row of that place."""

    def __init__(self, symbols: np.ndarray, width: int) -> None:
        order = np.argsort(symbols * width + np.append(symbols[1:], 0))
        row = np.empty(len(order), np.int32)
        row[order] = np.arange(len(order), dtype=np.int32)
        self.next, self.row = symbols[order - 1], row[order - 1]


class PhraseIndex:
    """An index of a sequence of symbols and of its reverse, which grows phrases on either side.

    A phrase of up to two symbols is a range of rows in each order: those that begin with it, read forwards, and with its
    reverse. 0 separates phrases, and begins and ends the sequence.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = symbols
        self.size = np.bincount(symbols)
        self.low = np.cumsum(self.size) - self.size

    @cached_property
    def forwards(self) -> Side:
        return Side(self.symbols, len(self.size))

    @cached_property
    def backwards(self) -> Side:
        return Side(self.symbols[::-1], len(self.size))

    def extend(self, side: Side, low: np.ndarray, other: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """All phrases with one symbol more, on the left (``forwards``) or right (``backwards``): the phrase each grew from, the symbol, both ranges, and the count.

        ``low`` are the phrases' first rows in the order of that side, ``other`` in the other one.
        """
        begin = np.cumsum(size) - size
        parent = np.repeat(np.arange(len(size)), size)
        rows = np.arange(len(parent)) + (low - begin)[parent]
        key = parent * len(self.size) + side.next[rows]
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        grown = np.minimum.reduceat(side.row[rows[order]], first) if len(first) else first
        parent, symbol = np.divmod(key[first], len(self.size))
        # In the other order, a phrase's rows are sorted by the symbol that was added.
        moved = other[parent] + first - begin[parent]
        real = symbol > 0
        return tuple(x[real] for x in (parent, symbol, grown, moved, np.diff(np.append(first, len(key)))))


def _salt(lang: str) -> int:
    """A number of its own for each language, which keeps its words apart from those of others."""
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest())


class Shard:
    """The words of some texts, by language."""

    def __init__(self) -> None:
        self.hashes, self.size, self.words, self.langs = [np.zeros(1, np.uint64)], 0, {}, {}

    def add(self, texts: pa.Array, langs: list[str], spelled: bool) -> None:
        data, offsets = text_bytes(texts)
        data = _CHARS[data]
        words = split_words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data)))
        text = np.repeat(np.arange(len(texts)), np.diff(words.first))
        salts = {lang: _salt(lang) for lang in set(langs)}
        hashes = mix(words.hashes ^ np.array([salts[lang] for lang in langs], np.uint64)[text])
        for lang, n in zip(langs, np.diff(words.first).tolist()):
            self.langs[lang] = self.langs.get(lang, 0) + n
        piece = np.cumsum(data == ord("\n"))[words.starts] + text if len(text) else text
        ends = np.flatnonzero(np.diff(piece, append=-1))
        self.hashes.append(np.insert(hashes, ends + 1, 0))
        self.size += len(hashes)
        if spelled:
            raw = data.tobytes()
            for h, i in zip(*(x.tolist() for x in np.unique(hashes, return_index=True))):
                if h not in self.words:
                    self.words[h] = (langs[text[i]], raw[words.starts[i]:words.ends[i]].decode())


def shards(batches: Iterator[pa.RecordBatch], spelled: bool = False) -> Iterator[tuple[Shard, np.ndarray, PhraseIndex]]:
    """Each shard with its symbols' hashes and its index. A text is never cut."""
    def done(shard: Shard) -> tuple[Shard, np.ndarray, PhraseIndex]:
        names, symbols = np.unique(np.concatenate(shard.hashes), return_inverse=True)
        return shard, names, PhraseIndex(symbols.astype(np.int64))

    shard = Shard()
    for batch in batches:
        langs = batch["lang"].to_pylist()
        for i, part in groups(batch["text"]):
            shard.add(part, langs[i:i + len(part)], spelled)
            if shard.size >= SHARD_WORDS:
                yield done(shard)
                shard = Shard()
    if shard.size:
        yield done(shard)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's words, and for each language a row without word that counts all of its words."""
    for shard, names, index in shards(batches, spelled=True):
        spelled = [shard.words[h] for h in names[1:].tolist()]
        keys = np.append(names[1:], np.array([_salt(lang) for lang in shard.langs], np.uint64))
        yield pa.record_batch([keys.view(np.int64), pa.array([x for x, _ in spelled] + list(shard.langs), pa.string()),
                               pa.array([x for _, x in spelled] + [None] * len(shard.langs), pa.string()),
                               np.append(index.size[1:], list(shard.langs.values()))], ["key", "lang", "word", "n"])


class Frequent:
    """The set of frequent words or pairs as one bit for each key; some others seem to be in it."""

    def __init__(self, keys: DataFrame) -> None:
        self.bits = min(MOST_BITS, max(10, (keys.count() * BITS_EACH).bit_length()))
        bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - self.bits}) & 63 as int))")
        table = keys.groupBy(F.shiftrightunsigned("key", 70 - self.bits).alias("at")).agg(F.bit_or(bit).alias("word")).toArrow()
        self.words = np.zeros(1 << (self.bits - 6), np.uint64)
        self.words[np.asarray(table["at"])] = np.asarray(table["word"]).view(np.uint64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        slot = keys >> np.uint64(64 - self.bits)
        return self.words[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1


def _rows(first: np.ndarray, second: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([first.view(np.int64), second.view(np.int64), n], ["a", "b", "n"])


def _pairs(names: np.ndarray, index: PhraseIndex, words: Frequent) -> pa.RecordBatch:
    """A shard's pairs of frequent words, as the keys of both."""
    known = np.flatnonzero(words.has(names) & (names > 0))
    second, first, _, _, n = index.extend(index.forwards, index.low[known], index.low[known], index.size[known])
    stay = words.has(names[first])
    return _rows(names[first[stay]], names[known[second[stay]]], n[stay])


def _triples(names: np.ndarray, index: PhraseIndex, pairs: Frequent) -> pa.RecordBatch:
    """A shard's phrases of three words whose pairs are both frequent, as the keys of these. Pairs are found to the left of words, and grown to the right."""
    second, first, low, other, n = index.extend(index.forwards, index.low[1:], index.low[1:], index.size[1:])
    keys = pair(names[first], names[second + 1])
    stay = np.flatnonzero(pairs.has(keys))
    keys, second = keys[stay], second[stay] + 1
    grown, third, _, _, n = index.extend(index.backwards, other[stay], low[stay], n[stay])
    later = pair(names[second[grown]], names[third])
    stay = pairs.has(later)
    return _rows(keys[grown[stay]], later[stay], n[stay])


def _frequent_phrases(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words (see ``WORDS_DDL``), pairs (with a ``key``) and phrases of three words (see ``PHRASES_DDL``) that occur ``LEAST`` times."""
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "phrases")

    def kept(found: DataFrame, keys: list[str], name: str, always: Column) -> DataFrame:
        # A shard has each phrase once, so nothing is gained by adding up before the exchange.
        counted = found.repartition(*keys).groupBy(*found.columns[:-1]).agg(F.sum("n").alias("n"))
        counted.where((F.col("n") >= LEAST) | always).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def grown(shorter: DataFrame, grow: Callable[[np.ndarray, PhraseIndex, Frequent], pa.RecordBatch], name: str) -> DataFrame:
        frequent = spark.sparkContext.broadcast(Frequent(shorter))

        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, names, index in shards(batches):
                yield grow(names, index, frequent.value)

        return kept(docs.mapInArrow(each, PHRASES_DDL), ["a", "b"], name, F.lit(False))

    words = kept(docs.mapInArrow(count_words, WORDS_DDL), ["key"], "words", F.col("word").isNull())
    pairs = grown(words.where("word is not null").select("key"), _pairs, "pairs").withColumn("key", F.xxhash64("a", "b"))
    return words, pairs, grown(pairs.select("key"), _triples, "triples")


def _score(a: Column, left: Column, right: Column) -> Column:
    """Millionths of a * a / (left * right), rounded down. Exact for counts below 10^15."""
    a, left, right = (x.cast("decimal(15)") for x in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7)") * (a * a), left * right)


def mine_phrases(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, by how much more often their words meet than by chance.

    Returns lang, rank, phrase, a (its occurrences), l and r (those of its two parts), n (all words of the language) and score.
    Of a phrase's cuts into two parts, the one of lowest score counts. A pair is left out if a phrase of three words
    covers half of its occurrences. Texts are cut at punctuation and line breaks, A-Z count as small letters. Null texts have no
    words, a null language counts as ``und``; repeated rows count each time. Other columns aren't read.
    """
    counted, pairs, triples = _frequent_phrases(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")))
    words = counted.where("word is not null")
    x, y = (words.select(*[F.col(c).alias(f"{side}_{c}") for c in words.columns]) for side in "xy")
    pairs = (pairs.join(x, F.col("a") == F.col("x_key")).join(y, F.col("b") == F.col("y_key"))
             .select("key", F.col("x_lang").alias("lang"), F.col("x_word").alias("first"), F.col("y_word").alias("last"),
                     F.col("n").alias("a"), F.col("x_n").alias("l"), F.col("y_n").alias("r")))
    triples = triples.select(F.col("a").alias("left"), F.col("b").alias("right"), F.col("n").alias("m"))
    covers = (triples.select(F.explode(F.array("left", "right")).alias("inner"), "m").groupBy("inner").agg(F.max("m").alias("m")))
    twos = (pairs.join(covers, pairs["key"] == covers["inner"], "left").where(F.coalesce(F.col("m"), F.lit(0)) * 100 < F.col("a") * COVERED)
            .select("lang", F.concat_ws(" ", "first", "last").alias("phrase"), "a", "l", "r", _score(F.col("a"), F.col("l"), F.col("r")).alias("score")))
    p, q = (pairs.select(*[F.col(c).alias(f"{side}_{c}") for c in pairs.columns]) for side in "pq")
    cuts = [F.struct(_score(F.col("m"), left, right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))
            for k, left, right in ((1, F.col("p_l"), F.col("q_a")), (2, F.col("p_a"), F.col("q_r")))]
    threes = (triples.join(p, F.col("left") == F.col("p_key")).join(q, F.col("right") == F.col("q_key"))
              .select(F.col("p_lang").alias("lang"), F.concat_ws(" ", "p_first", "p_last", "q_last").alias("phrase"), F.col("m").alias("a"),
                      F.least(*cuts).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = twos.unionByName(threes).withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= top)
    totals = counted.where("word is null").select("lang", "n")
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
