"""Influence of accounts: who draws retweets, replies and mentions, from whom, and how that spreads.

A reaction is a post by someone else that retweets a stored post of an account, replies to the account or mentions it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import new_work_dir

DAMPING = 0.85
TOLERANCE = 1e-6
# One row holds about so many links of an account at most.
LINKS_IN_A_ROW = 10_000
RANKS_DDL = "user_id bigint, total double, last double, before double"


def reactions(posts: DataFrame, mentions: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """(account, kind, post, author, created_at): every reaction, once for each account and kind.

    ``accounts`` (user_id) restricts the accounts that are reacted to, before anything large is joined.
    """
    def of(rows: DataFrame, kind: str) -> DataFrame:
        chosen = rows if accounts is None else rows.join(accounts.select(F.col("user_id").alias("account")).distinct(), "account", "left_semi")
        return chosen.select("*", F.lit(kind).alias("kind"))

    by = posts.select(F.col("id").alias("post"), F.col("user_id").alias("author"), "created_at", "retweeted_status_id", "in_reply_to_user_id")
    originals = of(posts.select(F.col("id").alias("original"), F.col("user_id").alias("account")), "retweet")
    retweets = by.where(F.col("retweeted_status_id").isNotNull()).join(originals, F.col("retweeted_status_id") == F.col("original"))
    replies = of(by.withColumn("account", F.col("in_reply_to_user_id")).where("account is not null"), "reply")
    named = of(mentions.where("id is not null").select(F.col("status_id"), F.col("id").alias("account")).distinct(), "mention")
    mentioned = by.join(named, F.col("post") == F.col("status_id"))
    columns = ["account", "kind", "post", "author", "created_at"]
    found = retweets.select(*columns).unionByName(replies.select(*columns)).unionByName(mentioned.select(*columns))
    return found.where(F.col("account") != F.col("author"))


def account_impact(posts: DataFrame, mentions: DataFrame, followed: DataFrame) -> DataFrame:
    """Posts of each followed account (``user_id``) and the reactions to it, per week from Monday, with the number of people behind them.

    Weeks without either have no row. ``followed`` has a bounded number of ids.
    """
    ids = F.broadcast(followed.select("user_id").distinct())
    own = posts.join(ids, "user_id", "left_semi").select(
        F.col("user_id").alias("account"), F.lit("own").alias("kind"), F.lit(None).cast("bigint").alias("author"), "created_at")
    rows = own.unionByName(reactions(posts, mentions, ids).select("account", "kind", "author", "created_at"))
    counts = {"own": "posts", "retweet": "retweeted", "reply": "replied", "mention": "mentioned"}
    return (rows.groupBy(F.col("account").alias("user_id"), F.date_trunc("week", "created_at").cast("date").alias("week"))
            .agg(*[F.count_if(F.col("kind") == kind).alias(name) for kind, name in counts.items()],
                 F.count_distinct("author").alias("audience")))


def audience_overlap(posts: DataFrame, mentions: DataFrame, followed: DataFrame) -> DataFrame:
    """Every two followed accounts that people react to in common, with the sizes of both audiences and their overlap (1: the same people).

    An account's audience is everyone behind its reactions. A person adds one pair for every two followed accounts that they
    react to; pairs are counted before they are exchanged.
    """
    spark, folder = posts.sparkSession, new_work_dir(posts.sparkSession, "audience")
    reactions(posts, mentions, F.broadcast(followed.select("user_id").distinct())).select("account", "author").distinct().write.parquet(folder)
    audience = spark.read.schema("account bigint, author bigint").parquet(folder)
    sizes = audience.groupBy("account").agg(F.count("*").alias("size"))
    a, b = (audience.select(F.col("account").alias(f"user_{x}"), "author") for x in "ab")
    shared = a.join(b, "author").where("user_a < user_b").groupBy("user_a", "user_b").agg(F.count("*").alias("shared"))
    for x in "ab":
        shared = shared.join(sizes.select(F.col("account").alias(f"user_{x}"), F.col("size").alias(f"audience_{x}")), f"user_{x}")
    return shared.select("user_a", "user_b", "audience_a", "audience_b", "shared",
                         (F.col("shared") / (F.col("audience_a") + F.col("audience_b") - F.col("shared"))).alias("overlap"))


def attention(posts: DataFrame, mentions: DataFrame) -> DataFrame:
    """(source, target, weight): the posts of one account that react to another, each counted once for all its kinds of reaction."""
    once = reactions(posts, mentions).select("post", "author", "account").distinct()
    return once.groupBy(F.col("author").alias("source"), F.col("account").alias("target")).agg(F.count("*").alias("weight"))


def _passed_on(links: DataFrame, damping: float) -> DataFrame:
    """``links`` with ``share``, the part of the source's rank that each passes on, and ``part``, which parts the links of a source with very many."""
    out = links.groupBy("source").agg(F.sum("weight").alias("out"), F.count("*").alias("n"))
    part = F.pmod(F.xxhash64("target"), F.expr(f"n div {LINKS_IN_A_ROW} + 1"))
    return links.join(out, "source").select("source", "target", "weight", (F.col("weight") / F.col("out") * damping).alias("share"), part.alias("part"))


def _round(ranks: DataFrame, shares: DataFrame) -> DataFrame:
    """``ranks`` after one more round: each account's row and what it passes on are added up by account, in one exchange."""
    once = F.coalesce("first", F.lit(True))
    own = F.struct("user_id", F.lit(0.0).alias("last"), F.when(once, F.col("total")).otherwise(0.0).alias("total"),
                   F.when(once, F.col("last")).otherwise(0.0).alias("before"))
    given = F.transform("links", lambda x: F.struct(x["target"].alias("user_id"), (F.col("last") * x["share"]).alias("last"),
                                                    F.lit(0.0).alias("total"), F.lit(0.0).alias("before")))
    rows = F.when(F.col("links").isNull() | (F.col("last") == 0), F.array(own)).otherwise(F.concat(F.array(own), given))
    return (ranks.join(shares, F.col("user_id") == F.col("source"), "left").select(F.inline(rows)).groupBy("user_id")
            .agg((F.sum("total") + F.sum("last")).alias("total"), F.sum("last").alias("last"), F.sum("before").alias("before")))


def influence_rank(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """PageRank over weighted ``links`` (source, target, weight): user_id, rank and attention, the weight that points to the account.

    The rank of accounts that point to nobody goes to all alike, which only scales the result; so it is left out of the
    rounds and the ranks are scaled to a sum of 1 at the end. Only accounts that both draw and give attention take part in the
    rounds: the others pass nothing on after the first, and get their ranks from the settled ones at the end.

    What is left to add to a rank after a round lies between
    what the smallest and the largest rate of decline of any account give: all later rounds keep to these rates. The rounds end once that
    leaves no rank open by more than ``tolerance``, relative to the rank.
    """
    spark, folder = links.sparkSession, new_work_dir(links.sparkSession, "influence")
    links.write.parquet(f"{folder}/links")
    links = spark.read.schema("source bigint, target bigint, weight bigint").parquet(f"{folder}/links")
    _passed_on(links, damping).write.parquet(f"{folder}/shares")
    passed = spark.read.schema("source bigint, target bigint, weight bigint, share double, part bigint").parquet(f"{folder}/shares")
    sources = links.select(F.col("source").alias("user_id")).distinct()
    ranks = (passed.groupBy(F.col("target").alias("user_id")).agg(F.sum("share").alias("last")).join(sources, "user_id", "left_semi")
             .selectExpr("user_id", "1 + last as total", "last", "1D as before"))
    ranks.write.parquet(f"{folder}/0")
    ranks = spark.read.schema(RANKS_DDL).parquet(f"{folder}/0")
    taking_part = ranks.select("user_id")
    # Kept as they are joined in every round, so that only ranks are moved.
    shares = (passed.join(taking_part, F.col("source") == F.col("user_id"), "left_semi").join(taking_part, F.col("target") == F.col("user_id"), "left_semi")
              .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "source")
              .groupBy("source", "part").agg(F.collect_list(F.struct("target", "share")).alias("links"))
              .withColumn("first", F.row_number().over(Window.partitionBy("source").orderBy("part")) == 1).drop("part")
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        shares.count()
        i = 0
        while True:
            for _ in range(4):  # rounds for each table that is written
                ranks = _round(ranks, shares)
            i += 1
            ranks.select("user_id", "total", "last", "before").write.parquet(f"{folder}/{i}")
            ranks = spark.read.schema(RANKS_DDL).parquet(f"{folder}/{i}")
            rate = F.when(F.col("before") > 0, F.col("last") / F.col("before"))
            low, high, left, relative = ranks.agg(F.min(rate), F.max(rate), F.sum("last"), F.max(F.col("last") / F.col("total"))).first()
            if not left:
                factor = 0.0
                break
            # Each round passes on at most the damped part of all that was added; and no total is below 1.
            if left * damping / (1 - damping) <= tolerance / 2:
                factor = 0.0
                break
            if high < 1:
                least, most = low / (1 - low), high / (1 - high)
                factor = (least + most) / 2
                if relative * (most - least) / 2 <= tolerance / 2:
                    break
    finally:
        shares.unpersist()
    settled = ranks.select(F.col("user_id").alias("source"), (F.col("total") + F.col("last") * factor).alias("rank"))
    drawn = (passed.join(settled, "source", "left").groupBy(F.col("target").alias("user_id"))
             .agg((F.sum(F.coalesce("rank", F.lit(1.0)) * F.col("share")) + 1).alias("rank"), F.sum("weight").alias("attention")))
    drawn.unionByName(sources.selectExpr("user_id", "1D as rank", "0L as attention")).groupBy("user_id").agg(
        F.max("rank").alias("rank"), F.max("attention").alias("attention")).write.parquet(f"{folder}/ranks")
    final = spark.read.schema("user_id bigint, rank double, attention bigint").parquet(f"{folder}/ranks")
    whole = final.agg(F.sum("rank")).first()[0]
    return final.select("user_id", (F.col("rank") / (whole or 1.0)).alias("rank"), "attention")
