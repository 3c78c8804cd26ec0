"""Whole conversations, put together from the reply ids that posts carry.

A post replies to one status at most, so following the replies from any status leads to one end: a status that
replies to nothing known, or a circle. All statuses with the same end form a thread. The way is
followed in doubling steps: each round, every status that was replied to looks up where its current target has got to, so
the number of rounds grows with the logarithm of the longest chain. Statuses without replies, by far the most, take no part
in the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import new_work_dir

WAYS_DDL = "node bigint, at bigint, low bigint"


def reply_ends(links: DataFrame) -> DataFrame:
    """``node`` and ``end`` for every node that ``links`` (id, parent) point to; nodes joined by links share an end.

    ``id`` is unique. The end is the node without a link of its own that all ways lead to, or a circle's lowest node. Each round is
    written to the shared work folder, so a lost executor costs one round.
    """
    spark, folder = links.sparkSession, new_work_dir(links.sparkSession, "threads")
    targets = links.select(F.col("parent").alias("node")).distinct()
    own = links.select(F.col("id").alias("_id"), "parent")
    ways = targets.join(own, F.col("node") == F.col("_id"), "left").select("node", F.coalesce("parent", "node").alias("at"), F.col("node").alias("low"))
    before = None
    for i in range(64):
        # low is the lowest node on the way so far, at is not part of it.
        ways.write.parquet(f"{folder}/{i}")
        ways = spark.read.schema(WAYS_DDL).parquet(f"{folder}/{i}")
        # Once no way gets shorter, all have reached a last node or a circle; once no low changes, circles were gone round.
        now = ways.agg(F.count_distinct("at"), F.sum(F.col("low").cast("decimal(38)"))).first()
        if now == before:
            break
        before = now
        there = ways.select(F.col("node").alias("_node"), F.col("at").alias("_at"), F.col("low").alias("_low"))
        ways = ways.join(there, F.col("at") == F.col("_node")).select("node", F.col("_at").alias("at"), F.least("low", "_low").alias("low"))
    ends = ways.select(F.col("node").alias("_node"), F.col("low").alias("end"))
    return ways.join(ends, F.col("at") == F.col("_node")).select("node", "end")


def reply_threads(posts: DataFrame) -> DataFrame:
    """One row per conversation: its lowest status id, its stored posts, the statuses that aren't stored, authors, first and last time.

    Needs unique ids. Posts that neither reply nor are replied to are in no thread. A popular status' replies meet only in sums
    that are formed per partition first, and in joins with one row for the status, which adaptive execution splits.
    """
    stored = posts.select("id", "in_reply_to_status_id", "user_id", "created_at")
    replies = stored.where(F.col("in_reply_to_status_id").isNotNull())
    ends = reply_ends(replies.select("id", F.col("in_reply_to_status_id").alias("parent")))
    members = replies.join(ends, F.col("in_reply_to_status_id") == F.col("node")).select("end", "id", "user_id", "created_at")
    # Statuses that were replied to but reply to nothing: stored or not.
    firsts = ends.join(replies.select(F.col("id").alias("_id")), F.col("node") == F.col("_id"), "left_anti")
    openers = (stored.where(F.col("in_reply_to_status_id").isNull()).join(firsts.select("node"), F.col("id") == F.col("node"), "left_semi")
               .select("id", "user_id", "created_at"))
    firsts = firsts.join(openers, F.col("node") == F.col("id"), "left").select(
        "end", F.col("node").alias("id"), "user_id", "created_at", F.col("id").isNull().alias("missing"))
    return (members.withColumn("missing", F.lit(False)).unionByName(firsts).groupBy("end")
            .agg(F.min("id").alias("thread_id"), F.count_if(~F.col("missing")).alias("posts"), F.count_if("missing").alias("missing"),
                 F.count_distinct("user_id").alias("authors"), F.min("created_at").alias("started"), F.max("created_at").alias("ended"))
            .drop("end"))
