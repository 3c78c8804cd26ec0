"""Exact duplicates by progressive refinement.

Documents that share their length with another one have a prefix hashed; those that share length
and prefix with another one have their whole content hashed; groups are equal digests. Which
lengths and prefixes occur twice is kept as one bit for each of a fixed number of
slots, so it can be sent to all workers whatever the corpus. Two different lengths or prefixes
in one slot only cause content to be hashed that need not be. No text moves
between machines to find the groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.columns import with_others
from feedlens.llm.slots import bits, slot_of, with_flag

PREFIX_CHARS = 256


def _with_shared(docs: DataFrame, slot: Column, name: str) -> DataFrame:
    """``docs`` with a flag that tells whether another row falls in the row's slot."""
    twice = docs.select(slot.alias("slot")).where("slot is not null").groupBy("slot").count().where("count > 1")
    return with_flag(docs, slot, bits(twice), name)


def _digested(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``_digest``: of the whole text if another document has its length and prefix, else null."""
    content = F.coalesce(F.col(text), F.lit(""))
    length = F.octet_length(content)
    by_length = _with_shared(docs, slot_of(length), "_same_length")
    prefix = slot_of(length, F.substring(content, 1, PREFIX_CHARS))
    by_prefix = _with_shared(by_length, F.when(F.col("_same_length"), prefix), "_same_prefix")
    return by_prefix.withColumn("_digest", F.when(F.col("_same_prefix"), F.sha2(content, 256))).drop("_same_length", "_same_prefix")


def mark_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal if all their bytes are; null counts as empty. Of equal texts the largest id
    stays. Rows that repeat both id and text count towards the size, and ``kept`` is true
    for each of them. A null id stays only if its group has no other. Columns of ``docs`` with
    one of the three names are replaced.
    """
    return with_others(docs, [doc_id, text], lambda given: _mark(given, doc_id, text))


def _mark(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    # Texts without an equal have a key of their own, so they don't meet in one task.
    rows = (_digested(docs, text).drop(text)
            .withColumn("_digest", F.coalesce("_digest", F.concat(F.lit("id "), F.col(doc_id)), F.lit("id"))))
    groups = (_digested(docs.select(doc_id, text), text).where("_digest is not null").groupBy("_digest")
              .agg(F.max(doc_id).alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"))
    joined = rows.join(groups, "_digest", "left").drop("_digest")
    return (joined.withColumn("keep_id", F.coalesce("keep_id", doc_id))
            .withColumn("group_size", F.coalesce("group_size", F.lit(1).cast("bigint")))
            .withColumn("kept", F.col(doc_id).eqNullSafe(F.col("keep_id"))))


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each distinct text, all columns kept: the one with the largest id.

    Of rows that repeat both id and text, any one stays. Only texts that may have an equal are moved.
    """
    return with_others(docs, [doc_id, text], lambda given: _drop(given, doc_id, text))


def _drop(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    found = _digested(docs, text)
    alone = found.where("_digest is null").select(docs.columns)
    rank = F.coalesce(F.col(doc_id).cast("bigint"), F.lit(-2**63))
    kept = (found.where("_digest is not null").groupBy("_digest")
            .agg(F.max_by(F.struct(*docs.columns), rank).alias("_row")).select("_row.*"))
    return alone.unionByName(kept)
