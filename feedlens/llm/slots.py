"""Sets of keys as one bit for each of a fixed number of slots.

Such a set is small enough to send to all workers whatever the number of keys. A key that isn't in
it may still be found there, so it only serves to leave work out, never to decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 64 slots make a row of 16 bytes in what is broadcast: 65,536 rows at most.
SLOTS = 1 << 22


def slot_of(*keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS))


def bits(slots: DataFrame) -> DataFrame:
    """The set of the slots in the column ``slot``, 64 to a row."""
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    return slots.groupBy(F.expr("slot >> 6").alias("_word")).agg(F.bit_or(bit).alias("_bits"))


def with_flag(rows: DataFrame, slot: Column, found: DataFrame, name: str) -> DataFrame:
    """``rows`` with a flag that tells whether their slot is in the set ``found``; null slots are in none."""
    at = rows.withColumn("_slot", slot).withColumn("_word", F.expr("_slot >> 6"))
    flag = F.expr("coalesce(getbit(_bits, cast(_slot & 63 as int)) = 1, false)")
    return at.join(F.broadcast(found), "_word", "left").withColumn(name, flag).drop("_word", "_slot", "_bits")


def without(docs: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``docs`` less the rows whose ``key`` is among the values of ``ids`` (one column). Only rows that may go are moved."""
    ids = ids.toDF("_key").distinct()
    flagged = with_flag(docs, slot_of(F.col(key)), bits(ids.select(slot_of(F.col("_key")).alias("slot"))), "_maybe")
    stay = flagged.where("not _maybe").drop("_maybe")
    maybe = flagged.where("_maybe").drop("_maybe")
    return stay.unionByName(maybe.join(ids, maybe[key] == ids["_key"], "left_anti"))
