"""Two-horizon leaderboards: rank on the last 7 days, report the last 28.

Each board picks its winners with a top-k over a short window and then
reports the winners' daily activity over a longer one. The winner set is
bounded by k, so it is broadcast into a semi-join against the posts; the
ranking itself runs as a per-partition top-k.

Both windows are measured from the ``as_of`` instant itself (not from its
midnight), with strict lower bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.timefmt import since_instant, utc_datum
from feedlens.operators.lists import retweets_per_original

RANK_DAYS = 7
REPORT_DAYS = 28


def top_members_timeline(lists: DataFrame, accounts: DataFrame, posts: DataFrame,
                         list_names: list[str], as_of, k: int = 15) -> DataFrame:
    """Daily posts and retweets of the k listed accounts most active in the last 7 days."""
    member_ids = (lists.filter(F.col("list_name").isin(list_names))
                  .select(F.col("user_id").alias("_uid")).distinct())
    candidates = (accounts.select("id", "screen_name", "name")
                  .join(member_ids, accounts["id"] == member_ids["_uid"], "left_semi"))

    def scored(since):
        p = posts.filter(F.col("created_at") > since).select("id", "user_id", "created_at")
        p = p.join(candidates.select(F.col("id").alias("_cid")),
                   p["user_id"] == F.col("_cid"), "left_semi")
        rt = retweets_per_original(posts, p)
        return (p.join(rt, p["id"] == rt["orig_id"], "left")
                .select("id", "user_id", "created_at", F.coalesce(F.col("n_rt"), F.lit(0)).alias("n_rt")))

    score = (scored(since_instant(as_of, days=RANK_DAYS)).groupBy("user_id")
             .agg((F.count(F.lit(1)) + F.sum("n_rt")).alias("score")))
    winners = score.orderBy(F.col("score").desc(), "user_id").limit(k).select("user_id")

    recent = scored(since_instant(as_of, days=REPORT_DAYS))
    recent = recent.join(F.broadcast(winners), "user_id", "left_semi")
    named = recent.join(accounts.select(F.col("id").alias("user_id"), "screen_name", "name"), "user_id")
    daily = (named.groupBy("screen_name", "name", utc_datum(F.col("created_at")).alias("datum"),
                           F.to_date("created_at").alias("_day"))
             .agg(F.count_distinct("id").alias("tweets"), F.sum("n_rt").cast("bigint").alias("retweets")))
    return (daily.orderBy((F.col("tweets") + F.col("retweets")).desc(), "screen_name", "name", "_day")
            .select("screen_name", "name", "datum", "tweets", "retweets"))


def _tag_timeline(tags: DataFrame, posts: DataFrame, category: str, as_of, k: int) -> DataFrame:
    t = tags.filter(F.col("category") == category).select("status_id", "tag")

    def joined(days):
        p = posts.filter(F.col("created_at") > since_instant(as_of, days=days)).select("id", "created_at")
        return t.join(p, t["status_id"] == p["id"]).select("tag", "created_at")

    winners = (joined(RANK_DAYS).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), "tag").limit(k).select("tag"))
    report = joined(REPORT_DAYS).join(F.broadcast(winners), "tag", "left_semi")
    return (report.groupBy("tag", utc_datum(F.col("created_at")).alias("datum"),
                           F.to_date("created_at").alias("_day"))
            .agg(F.count(F.lit(1)).alias("tweets"))
            .orderBy(F.col("tweets").desc(), "tag", "_day"))


def top_people_timeline(tags: DataFrame, posts: DataFrame, as_of, k: int = 15,
                        category: str = "person") -> DataFrame:
    """Daily counts over 28 days of the k person tags most frequent in the last 7 days."""
    d = _tag_timeline(tags, posts, category, as_of, k)
    return d.select(F.col("tag").alias("name"), F.col("tag").alias("screen_name"), "tweets", "datum",
                    F.lit(0).cast("int").alias("retweets"))


def top_topics_timeline(tags: DataFrame, posts: DataFrame, as_of, k: int = 15,
                        category: str = "thema") -> DataFrame:
    """Daily counts over 28 days of the k topic tags most frequent in the last 7 days."""
    d = _tag_timeline(tags, posts, category, as_of, k)
    return d.select(F.col("tag").alias("topic"), "tweets", "datum", F.lit(0).cast("int").alias("retweets"))
