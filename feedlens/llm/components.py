"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import new_work_dir


def _to_lowest(links: DataFrame) -> DataFrame:
    """Each node of ``b``, linked to the lowest that its ``a`` is linked to (or ``a`` itself, if lower)."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(lowest, "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node in the columns ``a`` and ``b`` of ``links``.

    A component is named after its lowest node. Alternates two steps until nothing changes: every
    node's higher neighbours are linked to its lowest neighbour, then its lower ones are. The
    number of rounds grows with the logarithm of the longest path. Each round is written to
    the shared work folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for i in range(1_000):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _to_lowest(large)
        down = small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        up = small.select("a", F.col("low").alias("b"))
        down.unionByName(up).distinct().write.parquet(f"{folder}/{i}")
        links = spark.read.schema("a bigint, b bigint").parquet(f"{folder}/{i}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError("components did not settle")
    roots = links.select(F.col("b").alias("a"), "b")
    return links.unionByName(roots).distinct().select(F.col("a").alias("node"), F.col("b").alias("component"))
