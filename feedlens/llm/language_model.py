"""A two-word language model whose counts lie in a log-frequency Bloom filter.

Counts of words and word pairs are gathered over all training texts and rounded down to the steps of
``STEPS``. The filter holds each n-gram once for each step up to its count; so asking for step after
step, until one is missing, gives the count back. The filter is parted into sections by the n-grams' hashes. Their
number grows with the texts and each is as large as its n-grams need, so every n-gram is held at any size of the corpus
and no worker needs more than one section at a time: the texts' distinct n-grams are sent to the sections and the counts come back.

The texts are split into words once and wait in a table meanwhile. Only n-grams and counts go through the sections: a worker that
writes many megabytes while as many are still sent to it can stall for good once the buffers between it and Spark are full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from feedlens.llm.shuffles import TASK_TEXT, free_shuffles
from feedlens.llm.words import groups, mix, split_words
from feedlens.session import new_work_dir

STEPS = np.array([1, 2, 3, *(int(s * 2**k) for k in range(2, 46) for s in (1, 1.5))])
PROBES = 8
BITS_EACH = 16
# There is one section for so many bytes of text.
SECTION_TEXT = 1 << 21
# Texts ask for their n-grams' counts in groups of up to this many bytes: mostly all of a task at once, so that each n-gram is sent once.
GROUP_TEXT = TASK_TEXT * 3 // 2
PAIR_WEIGHT = 0.1
END = mix(np.array([1]))[0]
# A group of texts: its distinct words, each token's place among them, where each text begins, and which texts are learned from.
TEXTS_DDL = "group bigint, words binary, places binary, first binary, learned binary"
ASKED_DDL = "group bigint, section bigint, words binary, pairs binary, n binary"
FOUND_DDL = "group bigint, section bigint, levels binary, n binary, train_tokens bigint, train_words bigint"
SCORES_DDL = "n_tokens bigint, n_known bigint, base_score double, score double"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words, each text followed by END, and where each begins, with the total at the end."""
    parts = [split_words(part, lower=True) for _, part in groups(texts)]
    tokens = np.concatenate([np.insert(words.hashes, words.first[1:], END) for words in parts])
    return tokens, np.append(0, np.cumsum(np.concatenate([np.diff(words.first) + 1 for words in parts])))


def _pairs(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; 0 for the first of a text."""
    out = np.zeros(len(tokens), np.uint64)
    out[1:] = mix(tokens[:-1] * np.uint64(3) + tokens[1:])
    out[first[:-1]] = 0
    return out


def _by_section(grams: np.ndarray, n_sections: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of the grams by section, the sections that have any, and where each begins in that order, with the total at the end."""
    section = ((grams >> np.uint64(40)) % np.uint64(n_sections)).astype(np.int32)
    order = np.argsort(section, kind="stable")
    found, first = np.unique(section[order], return_index=True)
    return order, found, np.append(first, len(grams))


def _short(pairs: np.ndarray) -> bytes:
    """The lower 40 bits of each hash, enough to tell the pairs of one section apart."""
    return pairs.view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _long(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view(np.uint64).ravel()


def _narrow(counts: np.ndarray) -> bytes:
    """The counts with 1, 2, 4 or 8 bytes each, whatever the largest needs."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def _counts(data: bytes, n: int) -> np.ndarray:
    """``n`` counts from their narrow form."""
    return np.frombuffer(data, f"u{len(data) // n}").astype(np.int64) if n else np.zeros(0, np.int64)


def _planes(places: np.ndarray) -> bytes:
    """Compressed: all lowest bytes, then all second ones and so on."""
    return pa.compress(places.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _from_planes(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 4 * n, codec="zstd", asbytes=True), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()


def _places(grams: np.ndarray, step: int, size: int) -> Iterator[np.ndarray]:
    """Each gram's places for a step in a filter of ``size`` bits, a power of two."""
    value = mix(grams + mix(np.array([step])))
    for i in range(PROBES):
        yield (value + np.uint64(i) * (value >> np.uint64(32) | np.uint64(1))) & np.uint64(size - 1)


def _build(grams: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A filter that holds each gram for all steps up to its count."""
    level = np.searchsorted(STEPS, n, "right")
    bits = np.zeros(1 << int(level.sum() * BITS_EACH).bit_length(), bool)
    for step in range(1, int(level.max(initial=0)) + 1):
        for place in _places(grams[level >= step], step, len(bits)):
            bits[place] = True
    return bits


def _probe(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The step that each gram's count reaches, from 0 for those not found."""
    level = np.zeros(len(grams), np.uint8)
    left = np.arange(len(grams))
    for step in range(1, len(STEPS) + 1):
        there = np.ones(len(left), bool)
        for place in _places(grams[left], step, len(bits)):
            there &= bits[place]
        left = left[there]
        level[left] = step
        if not len(left):
            break
    return level


def _ask(n_sections: int):
    """Rows for the sections from groups of texts: the n-grams of each, and how often they occur in texts to learn from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                number, words, places, first, learned = (batch.column(k)[i].as_py() for k in range(5))
                words, first = np.frombuffer(words, np.uint64), np.frombuffer(first, np.int64)
                at = _from_planes(places, int(first[-1]))
                pairs, pair_at = np.unique(_pairs(words[at], first), return_inverse=True)
                of_training = np.repeat(np.frombuffer(learned, bool), np.diff(first))
                pair_n = np.bincount(pair_at[of_training], minlength=len(pairs))
                pair_n[pairs == 0] = 0
                grams, n = np.append(words, pairs), np.append(np.bincount(at[of_training], minlength=len(words)), pair_n).astype(np.uint32)
                order, sections, starts = _by_section(grams, n_sections)
                n_words = np.add.reduceat(order < len(words), starts[:-1], dtype=np.int64)
                grams, n = grams[order], n[order]
                parts = list(zip(starts[:-1].tolist(), (starts[:-1] + n_words).tolist(), starts[1:].tolist(), strict=True))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(parts), number)), pa.array(sections.astype(np.int64)),
                    pa.array([grams[a:b].tobytes() for a, b, _ in parts], pa.binary()),
                    pa.array([_short(grams[b:c]) for _, b, c in parts], pa.binary()),
                    pa.array([_narrow(n[a:c]) for a, _, c in parts], pa.binary())],
                    ["group", "section", "words", "pairs", "n"])

    return run


def _look_up(table: pa.Table) -> pa.Table:
    """Fills one section with what its rows have counted, and answers each row: all grams' levels, and the words' exact counts."""
    rows, train = len(table), np.zeros((2, len(table)), np.int64)
    words = [np.frombuffer(x, np.uint64) for x in table["words"].to_pylist()]
    pairs = [_long(x) for x in table["pairs"].to_pylist()]
    counts = [_counts(x, len(w) + len(p)) for x, w, p in zip(table["n"].to_pylist(), words, pairs, strict=True)]
    grams, at = np.unique(np.concatenate(words + pairs), return_inverse=True)
    n = np.bincount(at, np.concatenate([c[:len(w)] for c, w in zip(counts, words, strict=True)]
                                       + [c[len(w):] for c, w in zip(counts, words, strict=True)]), len(grams)).astype(np.int64)
    each = np.split(at, np.cumsum([len(x) for x in words + pairs])[:-1])
    known = n[np.unique(np.concatenate(each[:rows]))]
    train[:, 0] = known.sum(), (known > 0).sum()
    level = _probe(_build(grams[n > 0], n[n > 0]), grams)
    levels = pa.array([level[w].tobytes() + level[p].tobytes() for w, p in zip(each[:rows], each[rows:], strict=True)], pa.binary())
    exact = pa.array([_narrow(n[w]) for w in each[:rows]], pa.binary())
    return pa.table([table["group"], table["section"], levels, exact, *train], ["group", "section", "levels", "n", "train_tokens", "train_words"])


def score_texts(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """``docs`` without the text, with the log10 probability of each text as ``score``.

    The model learns from the rows for which ``training`` is true. Tokens are words, parted by white space, with A-Z
    folded to lower case, and one end for each text; null texts have the end alone. Also added:
    ``n_tokens``; ``n_known``, those seen in training; ``train_tokens``, all tokens of training; and ``base_score``,
    by exact word counts with one added to each. Columns of ``docs`` with one of these names are
    replaced. Each row is scored by itself, whatever its other columns hold.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "language-model")
    n_sections = (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // SECTION_TEXT + 1
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in (text, "n_tokens", "n_known", "train_tokens", "base_score", "score")))
    given = docs.select(rest.alias("doc"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    doc_type = given.schema["doc"].dataType

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for begin, group in groups(batch.column(1), GROUP_TEXT):
                tokens, first = _tokens(group)
                words, at, n = np.unique(tokens, return_inverse=True, return_counts=True)
                # Frequent words come first, so that most places are small numbers.
                order = np.argsort(-n, kind="stable")
                words, at = words[order], np.argsort(order)[at]
                learned = np.asarray(batch.column(2).slice(begin, len(group)).to_numpy(zero_copy_only=False), bool)
                binary = [pa.array([x], pa.binary()) for x in (words.tobytes(), _planes(at), first.astype(np.int64).tobytes(), learned.tobytes())]
                own = pa.ListArray.from_arrays(pa.array([0, len(group)], pa.int32()), batch.column(0).slice(begin, len(group)))
                yield pa.RecordBatch.from_arrays([pa.array([number]), *binary, own], ["group", "words", "places", "first", "learned", "docs"])
                number += 1

    texts_type = StructType.fromDDL(TEXTS_DDL).add("docs", ArrayType(doc_type))
    given.repartition(n_sections * SECTION_TEXT // TASK_TEXT + 1).mapInArrow(read, texts_type).write.option("compression", "zstd").parquet(f"{folder}/texts")
    texts = spark.read.schema(texts_type).parquet(f"{folder}/texts")
    free_shuffles(spark)
    asked = texts.drop("docs").mapInArrow(_ask(n_sections), ASKED_DDL)
    asked.groupBy("section").applyInArrow(_look_up, FOUND_DDL).write.option("compression", "zstd").parquet(f"{folder}/found")
    found = spark.read.schema(FOUND_DDL).parquet(f"{folder}/found")
    free_shuffles(spark)
    train_tokens, train_words = (int(x or 0) for x in found.agg(F.sum("train_tokens"), F.sum("train_words")).first())
    total = train_tokens + train_words + 1
    middle = np.append(0, np.sqrt(STEPS * 1.0) * np.sqrt(np.append(STEPS[1:] - 1, STEPS[-1])))

    def score(table: pa.Table) -> pa.Table:
        # The row of the texts comes first, then the answers by section.
        rows = np.argsort(np.asarray(table["section"]))
        texts, answers = table.slice(rows[0], 1), table.select(["levels", "n"]).take(rows[1:])
        words, first = np.frombuffer(texts["words"][0].as_py(), np.uint64), np.frombuffer(texts["first"][0].as_py(), np.int64)
        at = _from_planes(texts["places"][0].as_py(), int(first[-1]))
        pairs, pair_at = np.unique(_pairs(words[at], first), return_inverse=True)
        order, _, starts = _by_section(np.append(words, pairs), n_sections)
        n_words = np.add.reduceat(order < len(words), starts[:-1], dtype=np.int64).tolist()
        level, exact = np.zeros(len(order), np.uint8), np.zeros(len(words), np.int64)
        level[order] = np.frombuffer(b"".join(answers["levels"].to_pylist()), np.uint8)
        exact[order[order < len(words)]] = np.concatenate([_counts(x, k) for x, k in zip(answers["n"].to_pylist(), n_words, strict=True)])
        n = middle[level[:len(words)]][at]
        pair_level = level[len(words):][pair_at]
        before = np.append(1.0, n[:-1])
        follows = np.where(pair_level > 0, np.minimum(middle[pair_level] / np.maximum(before, 1), 1), 0)
        weight = np.full(len(at), PAIR_WEIGHT)
        weight[first[:-1]] = 0
        scores = np.log10(weight * follows + (1 - weight) * (n + 1) / total)
        sums = [np.add.reduceat(x, first[:-1]) for x in ((exact > 0).astype(np.int64)[at], np.log10((exact + 1) / total)[at], scores)]
        return pa.table([texts["docs"].combine_chunks().flatten(), np.diff(first), *sums], ["doc", "n_tokens", "n_known", "base_score", "score"])

    both = texts.drop("learned").withColumn("section", F.lit(-1).cast("bigint")).unionByName(
        found.drop("train_tokens", "train_words"), allowMissingColumns=True)
    scored = both.groupBy("group").applyInArrow(score, StructType([StructField("doc", doc_type), *StructType.fromDDL(SCORES_DDL)]))
    return scored.select("doc.*", "n_tokens", "n_known", F.lit(train_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
