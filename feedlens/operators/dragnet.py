"""Dragnet mode: the follow set widens hour by hour from what was accepted.

Every hour the subscription is rebuilt: the sheet's followed lists first,
then the dragnet candidates (accounts mentioned, or posting, more than five
times) computed over the stored tables plus everything accepted in earlier
hours, capped at 99,998 ids. Lines of the hour are then filtered with that
follow set. The result depends on the hour boundaries by design.

The replay is incremental. The feed is read, and held against the tracked terms, once; each hour's lines
then only meet the hour's follow set. Counts never fall, so the candidates of the stored tables stay candidates and are found
once. Each hour adds those that the statuses accepted so far have lifted over the bound; as only accounts that occur in the feed
can be, the hourly job reads the stored counts of these alone. Nothing grows on the driver beyond the capped sets.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.ingest import stored_among, valid_lines
from feedlens.operators.subscribe import (MAX_DRAGNET, MAX_FOLLOW, collect_terms, follow_ids, matched_terms,
                                          status_tokens, track_terms)
from feedlens.session import run_jobs
from feedlens.sources.store import AppendStore

DRAGNET_MORE_THAN = 5
ROLES = ("user_id", "retweeted_user_id", "replied_user_id")
ACCEPTED_DDL = ("arrival_seq bigint, id bigint, hour timestamp, by_track boolean, by_follow boolean, user_id bigint, "
                "user_screen_name string, new_post boolean, author_known boolean, mentions array<struct<screen_name:string,id:bigint>>")


def _candidates(mention_counts: DataFrame, account_names: DataFrame, post_counts: DataFrame,
                more_than: int, limit: int) -> list[tuple[int | None, str | None]]:
    """The dragnet candidates as (id, name), in this order, capped."""
    m = (mention_counts.groupBy("screen_name", "id").agg(F.sum("n").alias("n"))
         .filter(F.col("n") > more_than).select(F.col("screen_name").alias("name"), "id"))
    p = post_counts.groupBy("user_id").agg(F.sum("n").alias("n"))
    a = (account_names.join(p, account_names["id"] == p["user_id"], "left")
         .filter(F.coalesce(F.col("n"), F.lit(1)) > more_than)
         .select(F.col("screen_name").alias("name"), "id"))
    both = m.unionByName(a).distinct()
    rows = both.orderBy(F.col("id").asc_nulls_first(), F.col("name").asc_nulls_first()).limit(limit).collect()
    return [(r["id"], r["name"]) for r in rows]


def _in_order(candidate: tuple[int | None, str | None]) -> tuple:
    uid, name = candidate
    return uid is not None, uid or 0, name is not None, name or ""


def _feed(valid: DataFrame, terms: list[str], lang: str | None) -> DataFrame:
    """The first delivery of each status, if in the language, with what the replay needs of it."""
    mentions = F.coalesce(F.col("msg.entities.user_mentions"),
                          F.array().cast("array<struct<screen_name:string,name:string,id:bigint,id_str:string,indices:array<int>>>"))
    read = valid.withColumn("_toks", status_tokens()).select(
        F.col("msg.id").alias("id"),
        F.struct("arrival_seq", F.date_trunc("hour", "received_at").alias("hour"), F.col("msg.lang").alias("lang"),
                 (F.size(matched_terms(F.col("_toks"), terms)) > 0).alias("by_track"),
                 F.col("msg.user.id").alias("user_id"), F.col("msg.user.screen_name").alias("user_screen_name"),
                 F.col("msg.retweeted_status.user.id").alias("retweeted_user_id"),
                 F.col("msg.in_reply_to_user_id").alias("replied_user_id"),
                 F.transform(mentions, lambda m: F.struct(m["screen_name"].alias("screen_name"), m["id"].alias("id"))).alias("mentions")
                 ).alias("d"))
    first = read.groupBy("id").agg(F.min_by("d", "d.arrival_seq").alias("d")).select("id", "d.*").where("hour is not null")
    return first.where(F.col("lang") == lang) if lang else first


def replay_hourly(spark: SparkSession, feed_lines: DataFrame, posts: DataFrame, accounts: DataFrame,
                  mentions: DataFrame, lists: DataFrame, sheet: DataFrame, work_dir: str,
                  lang: str | None = "de", more_than: int = DRAGNET_MORE_THAN) -> DataFrame:
    """Accepted statuses of an hour-by-hour replay: (id, hour, by_track, by_follow)."""
    terms = collect_terms(track_terms(sheet))
    base_follow = [r["user_id"] for r in follow_ids(sheet, lists).orderBy("first_row", "user_id").collect()]

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(os.path.join(work_dir, name))
        return spark.read.schema(rows.schema).parquet(os.path.join(work_dir, name))

    # Read once, then put in order, so that an hour's lines lie together.
    feed = written("feed", _feed(valid_lines(feed_lines), terms, lang))
    known_posts = stored_among(feed.select(F.col("id").alias("_key")), posts, F.col("id")).select(F.col("_known").alias("_pid")).distinct()
    known_authors = (stored_among(feed.select(F.col("user_id").alias("_key")), accounts, F.col("id"))
                     .select(F.col("_known").alias("_aid")).distinct())
    lines = written("lines", feed.join(known_posts, F.col("id") == F.col("_pid"), "left")
                    .join(known_authors, F.col("user_id") == F.col("_aid"), "left")
                    .withColumn("new_post", F.col("_pid").isNull()).withColumn("author_known", F.col("_aid").isNotNull())
                    .drop("_pid", "_aid", "lang").repartitionByRange("hour", "arrival_seq").sortWithinPartitions("hour"))

    # Stored counts, reduced once; then those that the feed can change.
    base = run_jobs({
        "mentions": lambda: written("base/mentions", mentions.groupBy("screen_name", "id").agg(F.count(F.lit(1)).alias("n"))),
        "posts": lambda: written("base/posts", posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))),
    })
    names = accounts.select("id", "screen_name")
    stored = _candidates(base["mentions"], names, base["posts"], more_than, MAX_DRAGNET)
    named = lines.where("new_post").select(F.explode("mentions").alias("m")).select(F.col("m.screen_name").alias("_name"), F.col("m.id").alias("_id"))
    authors = lines.select(F.col("user_id").alias("_author")).distinct()
    met = run_jobs({
        "mentions": lambda: written("met/mentions", base["mentions"].join(
            named.distinct(), F.col("screen_name").eqNullSafe(F.col("_name")) & F.col("id").eqNullSafe(F.col("_id")), "left_semi")),
        "posts": lambda: written("met/posts", base["posts"].join(authors, F.col("user_id") == F.col("_author"), "left_semi")),
        "accounts": lambda: written("met/accounts", names.join(authors, F.col("id") == F.col("_author"), "left_semi")),
    })

    store = AppendStore(spark, os.path.join(work_dir, "accepted"))
    for i, hour in enumerate(r["hour"] for r in lines.select("hour").distinct().orderBy("hour").collect()):
        so_far = store.read("accepted", ACCEPTED_DDL, before=i)
        new = so_far.filter("new_post")
        d_m = (new.select(F.explode("mentions").alias("m"))
               .groupBy(F.col("m.screen_name").alias("screen_name"), F.col("m.id").alias("id"))
               .agg(F.count(F.lit(1)).alias("n")))
        d_p = new.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
        d_a = (so_far.filter(~F.col("author_known"))
               .groupBy(F.col("user_id").alias("id"))
               .agg(F.min_by("user_screen_name", "arrival_seq").alias("screen_name")))
        lifted = _candidates(met["mentions"].unionByName(d_m), met["accounts"].unionByName(d_a),
                             met["posts"].unionByName(d_p), more_than, MAX_DRAGNET) if i else []
        extra = sorted({*stored, *lifted}, key=_in_order)[:MAX_DRAGNET]
        follow = list(dict.fromkeys(uid for uid in (*base_follow, *(uid for uid, _ in extra)) if uid is not None))[:MAX_FOLLOW]
        followed = F.broadcast(spark.createDataFrame([(u,) for u in follow], "_fid bigint"))
        flags = lines.where(F.col("hour") == F.lit(hour)).withColumn("by_follow", F.lit(False))
        for role in ROLES:
            flags = (flags.join(followed, F.col(role) == F.col("_fid"), "left")
                     .withColumn("by_follow", F.col("by_follow") | F.col("_fid").isNotNull()).drop("_fid"))
        store.append("accepted", flags.where("by_track or by_follow").drop(*ROLES[1:]), i)
    return store.read("accepted", ACCEPTED_DDL).select("id", "hour", "by_track", "by_follow")
