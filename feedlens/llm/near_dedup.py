"""Documents linked by the Jaccard similarity of their word shingles: an exact join with PartEnum signatures.

Two documents that are similar enough share a signature (see ``shingle_sets``), so only documents that
share one are compared, by whole texts. Where many share one, not all pairs are made: each is
compared with the first, then those of different components with a neighbour, and only documents that are not in one
component by then are compared with each other. A pair is left out only if its two documents are linked already.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedlens.llm.columns import with_others
from feedlens.llm.components import components
from feedlens.llm.shingle_sets import digests, intersections, shingle_sets, signatures, sketches
from feedlens.llm.shuffles import free_shuffles
from feedlens.llm.slots import bits, slot_of, with_flag
from feedlens.llm.words import release_memory
from feedlens.session import new_work_dir

SIGNED_DDL = "signature bigint, salt int, doc bigint, leader bigint, leads boolean"
# Bytes of text that a worker unpacks at once; one longer pair is taken alone.
AT_ONCE = 4 << 20
# Most bits of a short sketch, which goes with every signature of a document.
SHORT_BITS = 512
# Documents that meet their leader in one batch are dealt to so many groups of their own.
SALTS = 1 << 16
# Signatures that a worker sorts at once; the texts of one group may have more.
SIGNED_AT_ONCE = 1 << 19
# Documents of one signature that are put in order together.
AT_A_TIME = 10_000


def _portions(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Signatures and the document of each, about ``SIGNED_AT_ONCE`` at a time."""
    parts, size = [], 0
    for batch in batches:
        ids = np.asarray(batch.column(0))
        for begin, _, sets in shingle_sets(batch.column(1), words):
            found, row = signatures(sets, percent)
            parts.append((found, ids[row + begin]))
            size += len(found)
            if size >= SIGNED_AT_ONCE:
                yield tuple(map(np.concatenate, zip(*parts, strict=True)))
                parts, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*parts, strict=True)))
        parts.clear()


def _signed(words: int, percent: int):
    """Rows of (signature, document). Of documents that share a signature in one portion, only the lowest has
    salt 0, which goes on to meet those of other portions; so no signature gathers all its documents in one task."""

    def rows(signature: np.ndarray, doc: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((doc, signature))
        new = np.append(True, np.diff(signature[order]) != 0)[:len(doc)]
        at = np.flatnonzero(new)
        shared = np.diff(np.append(at, len(doc)))
        # Back in the order of documents, in which the rows compress better.
        leader, leads, first = np.empty_like(doc), np.zeros(len(doc), bool), np.zeros(len(doc), bool)
        leader[order] = np.repeat(doc[order][at], shared)
        leads[order[at]] = shared > 1
        first[order[at]] = True
        salt = np.where(first, 0, 1 + doc % SALTS).astype(np.int32)
        for a in range(0, len(doc), 100_000):
            b = slice(a, a + 100_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signature[b].view(np.int64)), pa.array(salt[b]), pa.array(doc[b]), pa.array(leader[b], mask=first[b]), pa.array(leads[b])],
                ["signature", "salt", "doc", "leader", "leads"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _portions(batches, words, percent):
            yield from rows(*portion)
            del portion
            release_memory()

    return run


def _features(words: int):
    @arrow_udf("struct<n: bigint, digest: bigint, sketch: array<bigint>, short: array<bigint>>")
    def features(text: pa.Array) -> pa.Array:
        fields = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        parts = [[pa.array([], kind)] for kind in fields]
        for _, _, sets in shingle_sets(text, words):
            lists = [pa.ListArray.from_arrays(first.astype(np.int32), bits)
                     for bits, first in (sketches(sets), sketches(sets, SHORT_BITS))]
            for part, column in zip(parts, [pa.array(np.diff(sets.first)), pa.array(digests(sets)), *lists], strict=True):
                part.append(column)
        release_memory()
        return pa.StructArray.from_arrays([pa.concat_arrays(p) for p in parts], ["n", "digest", "sketch", "short"])

    return features


def _possible(sketch: str, percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can be similar by their sizes and sketches."""
    width = f"least(size(a.{sketch}), size(b.{sketch}))"

    def folded(own: str) -> str:
        """The sketch at the smaller one's size."""
        parts = f"transform(sequence(0, size({own}) div {width} - 1), i -> slice({own}, int(i * {width} + 1), {width}))"
        return f"if(size({own}) = {width}, {own}, reduce({parts}, array_repeat(0L, {width}), (s, p) -> zip_with(s, p, (x, y) -> x ^ y)))"

    one, other = folded(f"a.{sketch}"), folded(f"b.{sketch}")
    differ = f"aggregate(zip_with({one}, {other}, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)"
    return F.expr(f"least(a.n, b.n) * 100 >= greatest(a.n, b.n) * {percent} "
                  f"and {differ} * {100 + percent} <= (a.n + b.n) * {100 - percent}")


def _similar(pairs: DataFrame, texts: DataFrame, features: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar. Texts are fetched only where sizes, digests and sketches leave it open."""

    @arrow_udf("binary")
    def packed(text: pa.Array) -> pa.Array:
        """Each text's size in 8 bytes, and the text compressed."""
        given = text.fill_null("").cast(pa.binary()).to_pylist()
        return pa.array([len(t).to_bytes(8, "little") + zlib.compress(t, 1) for t in given], pa.binary())

    def sizes(data: pa.Array) -> np.ndarray:
        return np.array([int.from_bytes(t.as_py()[:8], "little") for t in data], np.int64)

    def unpacked(data: pa.Array) -> pa.Array:
        return pa.array([zlib.decompress(t[8:]) for t in data.to_pylist()], pa.binary()).cast(pa.string())

    @arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = [np.zeros(0, bool)]
        ends, at = np.cumsum(sizes(left) + sizes(right)), 0
        while at < len(left):
            most = AT_ONCE + (ends[at - 1] if at else 0)
            begun, at = at, max(at + 1, int(np.searchsorted(ends, most, "right")))
            texts_b = unpacked(right.slice(begun, at - begun))
            for begin, end, a in shingle_sets(unpacked(left.slice(begun, at - begun)), words):
                for low, high, b in shingle_sets(texts_b.slice(begin, end - begin), words):
                    first = a.first[low:high + 1]
                    part = a._replace(hashes=a.hashes[first[0]:first[-1]], first=first - first[0])
                    both = intersections(part, b)
                    union = np.diff(first) + np.diff(b.first) - both
                    out.append((100 * both >= percent * union) & (both > 0))
        release_memory()
        return pa.array(np.concatenate(out))

    sized = F.struct("doc", "n", "digest", "sketch")
    (pairs.join(features.select(F.col("doc").alias("a"), sized.alias("f_a")), "a")
     .join(features.select(F.col("doc").alias("b"), sized.alias("f_b")), "b")
     .select(F.col("f_a").alias("a"), F.col("f_b").alias("b")).where(_possible("sketch", percent))
     .select("a.doc", "b.doc", F.expr("a.n = b.n and a.digest = b.digest")).toDF("a", "b", "equal").write.parquet(folder))
    left = pairs.sparkSession.read.parquet(folder)
    free_shuffles(pairs.sparkSession)
    unsure = left.where("not equal").select("a", "b")

    def side(name: str) -> DataFrame:
        ids = bits(unsure.select(slot_of(F.col(name)).alias("slot")))
        needed = with_flag(texts, slot_of(F.col("doc")), ids, "_needed").where("_needed")
        return needed.select(F.col("doc").alias(name), packed("text").alias(f"text_{name}"))

    with_texts = unsure.join(side("a"), "a").join(side("b"), "b")
    return left.where("equal").select("a", "b").union(with_texts.where(similar("text_a", "text_b")).select("a", "b"))


def _open(shared: DataFrame, found: DataFrame, features: DataFrame) -> DataFrame:
    """The documents ``b`` of signatures that several components share, with each signature's largest component and number of documents."""
    own = found.withColumnsRenamed({"node": "doc", "component": "root"})
    members = shared.join(own, "doc", "left").select("signature", "doc", F.coalesce("root", "doc").alias("root"))
    parts = members.groupBy("signature", "root").count().groupBy("signature").agg(
        F.max_by("root", "count").alias("main"), F.sum("count").alias("n_docs"), F.count("*").alias("n_parts")).where("n_parts > 1").drop("n_parts")
    short = features.select("doc", "n", "short")
    return members.join(parts, "signature").join(short, "doc").select("signature", "main", "n_docs", F.struct("doc", "root", "n", "short").alias("b"))


def _neighbours(open_rows: DataFrame, percent: int) -> DataFrame:
    """Pairs that lie side by side among a signature's documents in random order, so no more of them than documents.

    They join most of what is left of a large group of near copies, before all its pairs across components are made.
    """
    heap = F.pmod(F.xxhash64("b.doc"), F.expr(f"n_docs div {AT_A_TIME} + 1"))
    order = Window.partitionBy("signature", heap).orderBy(F.xxhash64("b.doc", "signature"), "b.doc")
    return (open_rows.withColumn("a", F.lag("b").over(order)).where(F.expr("a.root != b.root") & _possible("short", percent))
            .select(F.least("a.doc", "b.doc").alias("a"), F.greatest("a.doc", "b.doc").alias("b")).distinct())


def _across(open_rows: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a signature, lie in different components and can be similar by size and sketch."""
    # Every pair has a side that isn't in the signature's largest component.
    left = open_rows.where("b.root != main").select("signature", F.col("b").alias("a"))
    apart = F.expr("a.root != b.root and (b.root = main or a.doc < b.doc)")
    return (left.join(open_rows.select("signature", "main", "b"), "signature").where(apart & _possible("short", percent))
            .select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b")).distinct())


def link_similar(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_shingles`` and ``component_id``.

    A document's set holds its distinct runs of ``words`` words, A-Z folded to lower case; with
    fewer words it holds all of them as one run. Two documents are linked if 100 * intersection >=
    percent * union. component_id is the lowest id that links lead to, the document's own included.
    Documents without words, or with a null text, are linked with nothing; so are rows
    with a null id. Rows with one id are taken as one document that has all their texts' links.
    Columns of ``docs`` with one of the two names are replaced.
    """
    return with_others(docs, [doc_id, text], lambda given: _link(given, words, percent, doc_id, text))


def _link(docs: DataFrame, words: int, percent: int, doc_id: str, text: str) -> DataFrame:
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("bigint").alias("doc"), F.col(text).alias("text"))
    texts.select("doc", _features(words)("text").alias("f")).select("doc", "f.*").write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")

    group = Window.partitionBy("signature", "salt").orderBy("doc")
    shared = (texts.mapInArrow(_signed(words, percent), SIGNED_DDL)
              .withColumns({"lowest": F.first("doc").over(group), "next": F.lead("doc").over(group)})
              .where("salt != 0 or leads or doc != lowest or next is not null")
              .select("signature", "doc", F.when(F.col("salt") == 0, F.col("lowest")).otherwise(F.col("leader")).alias("leader")))
    shared.write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    free_shuffles(spark)

    pairs = shared.where("doc != leader").select(F.col("leader").alias("a"), F.col("doc").alias("b")).distinct()
    _similar(pairs, texts, features, words, percent, f"{folder}/first").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    free_shuffles(spark)
    found = components(links)
    for name, candidates in (("neighbours", _neighbours), ("across", _across)):
        _open(shared, found, features).write.parquet(f"{folder}/{name}-open")
        pairs = candidates(spark.read.parquet(f"{folder}/{name}-open"), percent)
        _similar(pairs, texts, features, words, percent, f"{folder}/{name}").write.parquet(f"{folder}/{name}-links")
        more = spark.read.parquet(f"{folder}/{name}-links")
        free_shuffles(spark)
        if not more.isEmpty():
            found = components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    sized = features.groupBy("doc").agg(F.max("n").alias("n_shingles")).join(found.withColumnRenamed("node", "doc"), "doc", "left")
    result = sized.select(F.col("doc").alias("_doc"), "n_shingles", F.coalesce("component", "doc").alias("component_id"))
    rest = docs.drop(text)
    return rest.join(result, rest[doc_id] == result["_doc"], "left").drop("_doc")
