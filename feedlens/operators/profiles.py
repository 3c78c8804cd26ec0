"""How accounts present themselves over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE = ["name", "screen_name", "location", "description"]
# Deliveries are first put together in stretches of so many, so a busy account's never meet in one task.
STRETCH = 10_000


def _runs(seen: DataFrame, keys: list[str]) -> DataFrame:
    """Consecutive rows of equal profile as one row each, within the groups of ``keys``."""
    order = Window.partitionBy(*keys).orderBy("first")
    changed = ~F.col("profile").eqNullSafe(F.lag("profile").over(order))
    numbered = seen.withColumn("changed", changed.cast("int")).withColumn("run", F.sum("changed").over(order))
    return numbered.groupBy(*keys, "run").agg(
        F.min_by("profile", "first").alias("profile"), F.min("first").alias("first"), F.max("last").alias("last"), F.min_by("since", "first").alias("since"),
        F.min_by("followers_first", "first").alias("followers_first"), F.max_by("followers_last", "last").alias("followers_last")).drop("run")


def profile_history(accounts: DataFrame, valid: DataFrame) -> DataFrame:
    """Every version of each profile, with its period and its followers at both ends.

    An account is seen first in ``accounts``, then with every parsed line that it wrote, in the order of arrival. A version lasts while
    name, screen name, location and description stay the same, nulls included; ``since`` is null for what was stored before.
    """
    stored = accounts.select(F.col("id").alias("user_id"), F.struct(*PROFILE).alias("profile"), F.lit(-1).cast("bigint").alias("first"),
                             F.lit(None).cast("timestamp").alias("since"), "followers_count")
    lines = valid.select(F.col("msg.user.id").alias("user_id"), F.struct(*[F.col(f"msg.user.{c}") for c in PROFILE]).alias("profile"),
                         F.col("arrival_seq").alias("first"), F.col("received_at").alias("since"), F.col("msg.user.followers_count").alias("followers_count"))
    seen = stored.unionByName(lines).select("user_id", F.floor(F.col("first") / STRETCH).alias("stretch"), "profile", "first", F.col("first").alias("last"), "since",
                                            F.col("followers_count").alias("followers_first"), F.col("followers_count").alias("followers_last"))
    versions = _runs(_runs(seen, ["user_id", "stretch"]).drop("stretch"), ["user_id"])
    order = Window.partitionBy("user_id").orderBy("first")
    return versions.select("user_id", F.row_number().over(order).alias("version"), "profile.*", "since", F.lead("since").over(order).alias("until"),
                           "followers_first", "followers_last")
