"""Campaign reports over the stored tables: tag trends, activity and top-k.

Counting conventions follow the stored data as it is: a repeated tag row
counts twice, an account without posts counts one (it survives a left join
as a single row), screen names are compared exactly.

Scale notes. Posts per author are counted once, with a map-side combined
aggregate, before any join with accounts; so an author writing a third of
all posts never sends a third of the posts through one join task. Top-k
results use ``orderBy().limit()``, which Spark runs as a per-partition
top-k followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.timefmt import since_midnight, utc_day
from feedlens.schemas import ACCOUNTS_COLUMNS, POSTS_COLUMNS


# ---------------------------------------------------------------- helpers

def posts_per_author(posts: DataFrame) -> DataFrame:
    """(user_id, n_posts) over all posts, combined map-side."""
    return posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_posts"))


def account_post_counts(accounts: DataFrame, posts: DataFrame) -> DataFrame:
    """(screen_name, id, count): rows of accounts left-joined to posts.

    An account with n posts gives n joined rows, one without posts gives 1.
    Account ids are unique, so this is already one row per (screen_name, id).
    """
    per_author = posts_per_author(posts)
    joined = accounts.select("id", "screen_name").join(
        per_author, accounts["id"] == per_author["user_id"], "left")
    return joined.select("screen_name", "id",
                         F.coalesce(F.col("n_posts"), F.lit(1)).cast("bigint").alias("count"))


def tag_rows_with_posts(posts: DataFrame, tags: DataFrame, category: str,
                        since=None) -> DataFrame:
    """(tag, created_at) for each tag row of a category whose post is stored."""
    t = tags.filter(F.col("category") == category).select("status_id", "tag")
    p = posts.select("id", "created_at")
    if since is not None:
        p = p.filter(F.col("created_at") > since)
    return t.join(p, t["status_id"] == p["id"]).select("tag", "created_at")


# ---------------------------------------------------------------- sizes

def corpus_counts(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row with the sizes of the status and account tables."""
    marks = (posts.select(F.lit(1).alias("s"), F.lit(0).alias("u"))
             .unionByName(accounts.select(F.lit(0).alias("s"), F.lit(1).alias("u"))))
    return marks.agg(F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("status_count"),
                     F.coalesce(F.sum("u"), F.lit(0)).cast("bigint").alias("user_count"))


# ---------------------------------------------------------------- tag trends

def tag_daily(posts: DataFrame, tags: DataFrame, category: str, top: int | None = None,
              since=None) -> DataFrame:
    """Tag rows per tag and UTC day; with ``top``, the busiest tag-days only."""
    rows = tag_rows_with_posts(posts, tags, category, since)
    daily = rows.groupBy("tag", utc_day(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("count"))
    if top is not None:
        return daily.orderBy(F.col("count").desc(), "day", "tag").limit(top)
    return daily.orderBy("day", "tag")


def tag_daily_recent(posts: DataFrame, tags: DataFrame, category: str, as_of, weeks: int = 4) -> DataFrame:
    """Tag rows per tag and day since ``as_of``'s midnight minus ``weeks`` (strict)."""
    rows = tag_rows_with_posts(posts, tags, category, since_midnight(as_of, weeks=weeks))
    return rows.groupBy("tag", utc_day(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("count"))


def tag_weekly_totals(posts: DataFrame, tags: DataFrame, category: str, as_of, weeks: int = 1) -> DataFrame:
    rows = tag_rows_with_posts(posts, tags, category, since_midnight(as_of, weeks=weeks))
    return rows.groupBy("tag").agg(F.count(F.lit(1)).alias("count"))


def tag_totals(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """Tag rows per tag over all categories; untagged posts form a null group."""
    p = posts.select("id")
    t = tags.select("status_id", "tag")
    joined = p.join(t, p["id"] == t["status_id"], "left")
    return joined.groupBy("tag").agg(F.count(F.lit(1)).alias("count"))


# ---------------------------------------------------------------- authors

def active_authors(accounts: DataFrame, posts: DataFrame, more_than: int = 10) -> DataFrame:
    counts = account_post_counts(accounts, posts)
    return (counts.filter(F.col("count") > more_than)
            .orderBy(F.col("count").desc(), "screen_name", "id"))


def top_screen_names(accounts: DataFrame, posts: DataFrame, n: int = 30) -> DataFrame:
    counts = account_post_counts(accounts, posts)
    return (counts.groupBy("screen_name").agg(F.sum("count").cast("bigint").alias("count"))
            .orderBy(F.col("count").desc(), "screen_name").limit(n))


def top_authors(accounts: DataFrame, posts: DataFrame, n: int = 30) -> DataFrame:
    counts = account_post_counts(accounts, posts)
    return counts.orderBy(F.col("count").desc(), "screen_name", "id").limit(n)


def top_hashtags(hashtags: DataFrame, posts: DataFrame, lang: str = "de", n: int = 20) -> DataFrame:
    """Most used hashtags in one language; occurrences, case-sensitive."""
    p = posts.filter(F.col("lang") == lang).select("id")
    h = hashtags.select("status_id", "text")
    joined = h.join(p, h["status_id"] == p["id"])
    return (joined.groupBy("text").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), "text").limit(n))


# ---------------------------------------------------------------- frequent accounts

def _frequent_sides(mentions: DataFrame, accounts: DataFrame, posts: DataFrame,
                    more_than: int) -> DataFrame:
    mentioned = (mentions.groupBy("screen_name", "id").agg(F.count(F.lit(1)).alias("count"))
                 .filter(F.col("count") > more_than))
    posting = account_post_counts(accounts, posts).filter(F.col("count") > more_than)
    return (mentioned.select(F.col("screen_name").alias("name"), "id", "count")
            .unionByName(posting.select(F.col("screen_name").alias("name"), "id", "count")))


def frequent_accounts(mentions: DataFrame, accounts: DataFrame, posts: DataFrame,
                      more_than: int = 5) -> DataFrame:
    """Accounts mentioned, and accounts posting, more than ``more_than`` times."""
    return _frequent_sides(mentions, accounts, posts, more_than).distinct()


def dragnet_candidates(mentions: DataFrame, accounts: DataFrame, posts: DataFrame,
                       more_than: int = 5, limit: int = 80000) -> DataFrame:
    """The accounts to follow automatically, by id then name, capped."""
    sides = _frequent_sides(mentions, accounts, posts, more_than).select("name", "id").distinct()
    return sides.orderBy(F.col("id").asc_nulls_first(), F.col("name").asc_nulls_first()).limit(limit)


# ---------------------------------------------------------------- latest statuses

def latest_statuses(posts: DataFrame, accounts: DataFrame, n: int = 20) -> DataFrame:
    """The newest statuses (by id, which grows with time), each with its author
    nested as one ``user`` object (null fields when the author is not stored)."""
    newest = posts.orderBy(F.col("id").desc()).limit(n)
    # The accounts are reduced to these authors first: a left join alone can't broadcast its left side.
    authors = newest.select(F.col("user_id").alias("_author")).distinct()
    a = (accounts.join(F.broadcast(authors), F.col("id") == F.col("_author"), "left_semi")
         .select(*[F.col(c).alias(f"_u_{c}") for c in ACCOUNTS_COLUMNS]))
    joined = newest.join(a, newest["user_id"] == a["_u_id"], "left")
    user = F.struct(*[F.col(f"_u_{c}").alias(c) for c in ACCOUNTS_COLUMNS])
    return (joined.select(*[c for c in POSTS_COLUMNS if c != "user_id"], user.alias("user"))
            .orderBy(F.col("id").desc()))
