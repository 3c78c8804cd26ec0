"""Curated lists: replacing a list, and the activity of its members.

A list is named by ``list_name`` alone in the activity reports (any owner),
and a member listed twice, or under two owners, has several list rows. The
reports keep that multiplication: ``retweeted`` counts (list row, post,
retweet) combinations, while ``tweets`` counts distinct posts.

Scale notes. Only retweets of the members' posts are counted, per original and
with a map-side combined aggregate, before they meet the posts, so a viral
post does not fan out through a join; posts are then reduced to one row per author (and day)
before the list rows are joined. The list side stays small; the plans
never join list rows to raw posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.timefmt import since_midnight, utc_day


def split_list_ref(ref: str) -> tuple[str, str]:
    """'owner/slug' split at the first '/', both parts trimmed."""
    if "/" not in ref:
        raise ValueError(f"list reference {ref!r} is not owner/slug")
    owner, slug = ref.split("/", 1)
    return owner.strip(), slug.strip()


def list_replace(lists: DataFrame, ref: str, members: DataFrame) -> DataFrame:
    """Replace the members of list ``owner/slug`` with ``members`` (user_id, screen_name).

    Rows of other lists are kept as they are, repeats included; an empty
    snapshot empties the list.
    """
    owner, slug = split_list_ref(ref)
    keep = lists.filter(~((F.col("list_user") == owner) & (F.col("list_name") == slug))
                        | F.col("list_user").isNull() | F.col("list_name").isNull())
    fresh = members.select(F.col("user_id").cast("bigint"), F.col("screen_name"),
                           F.lit(owner).alias("list_user"), F.lit(slug).alias("list_name"))
    return keep.select("user_id", "screen_name", "list_user", "list_name").unionByName(fresh)


def retweets_per_original(posts: DataFrame, originals: DataFrame) -> DataFrame:
    """(orig_id, n_rt): captured retweets of each post of ``originals``, made at any time."""
    wanted = originals.select(F.col("id").alias("_orig"))
    return (posts.select("retweeted_status_id")
            .join(wanted, F.col("retweeted_status_id") == F.col("_orig"), "left_semi")
            .groupBy(F.col("retweeted_status_id").alias("orig_id"))
            .agg(F.count(F.lit(1)).alias("n_rt")))


def _list_rows(lists: DataFrame, list_name: str, owner: str | None = None) -> DataFrame:
    rows = lists.filter(F.col("list_name") == list_name)
    if owner is not None:
        rows = rows.filter(F.col("list_user") == owner)
    return rows


def _member_posts(posts: DataFrame, rows: DataFrame, since=None) -> DataFrame:
    """Posts of listed accounts (semi-join on the list ids), with retweet counts."""
    member_ids = rows.select(F.col("user_id").alias("_uid")).distinct()
    p = posts
    if since is not None:
        p = p.filter(F.col("created_at") > since)
    p = p.join(member_ids, p["user_id"] == member_ids["_uid"], "left_semi")
    p = p.select("id", "user_id", "created_at")
    rt = retweets_per_original(posts, p)
    return (p.join(rt, p["id"] == rt["orig_id"], "left")
            .select("id", "user_id", "created_at", F.coalesce(F.col("n_rt"), F.lit(0)).alias("n_rt")))


def _activity(lists: DataFrame, posts: DataFrame, list_name: str, since, keep_silent: bool,
              owner: str | None) -> DataFrame:
    rows = _list_rows(lists, list_name, owner)
    per_member = (_member_posts(posts, rows, since).groupBy("user_id")
                  .agg(F.count(F.lit(1)).alias("n_posts"), F.sum("n_rt").alias("rt_sum")))
    groups = rows.groupBy("screen_name", "user_id").agg(F.count(F.lit(1)).alias("k"))
    how = "left" if keep_silent else "inner"
    joined = groups.join(per_member, "user_id", how)
    return (joined.select("screen_name", "user_id",
                          F.coalesce(F.col("n_posts"), F.lit(0)).cast("bigint").alias("tweets"),
                          (F.col("k") * F.coalesce(F.col("rt_sum"), F.lit(0))).cast("bigint").alias("retweeted"))
            .orderBy(F.col("retweeted").desc(), "screen_name", "user_id"))


def list_activity(lists: DataFrame, posts: DataFrame, list_name: str,
                  owner: str | None = None) -> DataFrame:
    """Per member: distinct posts and captured retweets of them; silent members with zeros."""
    return _activity(lists, posts, list_name, None, True, owner)


def list_activity_recent(lists: DataFrame, posts: DataFrame, list_name: str, as_of,
                         weeks: int = 1, owner: str | None = None) -> DataFrame:
    """As list_activity over posts since midnight minus ``weeks``; silent members drop out."""
    return _activity(lists, posts, list_name, since_midnight(as_of, weeks=weeks), False, owner)


def list_totals(lists: DataFrame, posts: DataFrame, list_name: str,
                owner: str | None = None) -> DataFrame:
    """One row: (list row, post) pairs and the sums of the posts' counters over them."""
    rows = _list_rows(lists, list_name, owner)
    member_ids = rows.select(F.col("user_id").alias("_uid")).distinct()
    p = posts.join(member_ids, posts["user_id"] == member_ids["_uid"], "left_semi")
    per_member = p.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"),
                                          F.sum("retweet_count").alias("rt"),
                                          F.sum("favorite_count").alias("fav"))
    joined = rows.select("user_id").join(per_member, "user_id", "inner")
    return joined.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tweets"),
                      F.sum("rt").cast("bigint").alias("retweet_sum"),
                      F.sum("fav").cast("bigint").alias("favorite_sum"))


def list_daily_activity(lists: DataFrame, posts: DataFrame, accounts: DataFrame, list_name: str,
                        as_of, weeks: int = 4, owner: str | None = None) -> DataFrame:
    """Per member and UTC day: posts and their captured retweets, on the original's day."""
    rows = _list_rows(lists, list_name, owner)
    daily = (_member_posts(posts, rows, since_midnight(as_of, weeks=weeks))
             .groupBy("user_id", utc_day(F.col("created_at")).alias("day"))
             .agg(F.count(F.lit(1)).alias("n_posts"), F.sum("n_rt").alias("rt_sum")))
    k = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("k"))
    names = accounts.select(F.col("id").alias("user_id"), "screen_name")
    joined = daily.join(k, "user_id").join(names, "user_id", "left")
    return (joined.select("screen_name", "user_id",
                          F.col("n_posts").cast("bigint").alias("tweets"),
                          (F.col("k") * F.col("rt_sum")).cast("bigint").alias("retweets"),
                          "day")
            .orderBy("day", F.col("retweets").desc(), "user_id"))


def list_top_retweeted(lists: DataFrame, posts: DataFrame, accounts: DataFrame, list_name: str,
                       n: int = 10, owner: str | None = None) -> DataFrame:
    """The members with most captured retweets, all time; silent members are absent."""
    rows = _list_rows(lists, list_name, owner)
    per_member = (_member_posts(posts, rows).groupBy("user_id")
                  .agg(F.count(F.lit(1)).alias("n_posts"), F.sum("n_rt").alias("rt_sum")))
    k = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("k"))
    names = accounts.select(F.col("id").alias("user_id"), "screen_name")
    joined = per_member.join(k, "user_id").join(names, "user_id", "left")
    return (joined.select("screen_name", "user_id",
                          F.col("n_posts").cast("bigint").alias("tweets"),
                          (F.col("k") * F.col("rt_sum")).cast("bigint").alias("retweets"))
            .orderBy(F.col("retweets").desc(), "user_id").limit(n))
