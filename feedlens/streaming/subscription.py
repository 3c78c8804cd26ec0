"""The live subscription: filter the feed with terms and follows reloaded
every hour, and store what is accepted, so that in dragnet mode the stored
data widens the filter for later traffic.

The reload is keyed on the feed's own clock (the period, an hour by
default, of the newest ``received_at`` in a micro-batch), so a replay after
a restart reloads at the same points. Each reload writes the terms and the
capped follow set as small tables of the store; all batches of that period
filter by these, also after a restart.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.feed_job import ingest_batch, stored_with_appends
from feedlens.operators.ingest import valid_lines
from feedlens.operators.reports import dragnet_candidates
from feedlens.operators.subscribe import (collect_terms, dragnet_follow_set, follow_ids,
                                          subscription_flags, track_filter, track_terms)
from feedlens.schemas import ACCOUNTS_DDL, MENTIONS_DDL, POSTS_DDL
from feedlens.sources.store import AppendStore

ACCEPTED_DDL = "arrival_seq bigint, id bigint, hour timestamp, by_track boolean, by_follow boolean"
MATCHED_DDL = "arrival_seq bigint, id bigint, saved_at timestamp, matched_terms array<string>"


def current_follow_set(sheet: DataFrame, lists: DataFrame, posts: DataFrame, accounts: DataFrame,
                       mentions: DataFrame, store: AppendStore, before: int, dragnet: bool) -> DataFrame:
    """Followed lists first, then (dragnet) frequent accounts of the stored data, capped."""
    base = follow_ids(sheet, lists)
    if not dragnet:
        return base.select("user_id")
    p = stored_with_appends(posts, store, "posts", POSTS_DDL, before)
    a = stored_with_appends(accounts, store, "accounts", ACCOUNTS_DDL, before)
    m = stored_with_appends(mentions, store, "mentions", MENTIONS_DDL, before)
    return dragnet_follow_set(base, dragnet_candidates(m, a, p))


def sheet_at(saves: DataFrame, instant: datetime) -> DataFrame:
    """The sheet as last saved at or before an instant: (row_no, type, filter, label), without rows before the first save."""
    earlier = saves.where(F.col("saved_at") <= F.lit(instant))
    last = earlier.agg(F.max("saved_at")).first()[0]
    return earlier.where(F.col("saved_at") == F.lit(last)).select(F.col("entry_no").alias("row_no"), "type", "filter", "label")


def start_term_filter(stream: DataFrame, read_saves: Callable[[], DataFrame], root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the status lines that match a tracked term of their hour.

    An hour (of ``received_at``) has the terms of the last save of the sheet at or before its start. ``read_saves`` gives the saves so
    far, a small table, and is called for each micro-batch. Lines of several hours in one batch are each held
    against their own terms, so neither the batches' bounds nor a restart matter.
    """
    store = AppendStore(stream.sparkSession, root)

    def each(batch: DataFrame, batch_id: int) -> None:
        lines = valid_lines(batch).withColumn("hour", F.date_trunc("hour", "received_at"))
        saves = read_saves()
        saved = sorted(r[0] for r in saves.select("saved_at").distinct().collect())
        hours: dict[datetime, list[datetime]] = {}
        for (hour,) in batch.select(F.date_trunc("hour", "received_at")).distinct().collect():
            if saved and saved[0] <= hour:
                hours.setdefault(saved[bisect_right(saved, hour) - 1], []).append(hour)
        kept = stream.sparkSession.createDataFrame([], MATCHED_DDL)
        for at, its_hours in hours.items():
            terms = collect_terms(track_terms(sheet_at(saves, at)))
            found = track_filter(lines.where(F.col("hour").isin(its_hours)), terms)
            kept = kept.unionByName(found.withColumn("saved_at", F.lit(at)))
        store.append("matched", kept, batch_id)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def matched(spark: SparkSession, root: str) -> DataFrame:
    return AppendStore(spark, root).read("matched", MATCHED_DDL)


def start_subscription_refresh(stream: DataFrame, read_sheet: Callable[[datetime], DataFrame], lists: DataFrame, posts: DataFrame,
                               accounts: DataFrame, mentions: DataFrame, root: str, checkpoint: str,
                               lang: str | None = "de", dragnet: bool = True,
                               available_now: bool = True, every_seconds: int = 3600) -> StreamingQuery:
    """Filter the feed stream, store accepted statuses, reload the filter every period.

    Periods are aligned multiples of ``every_seconds`` of ``received_at``
    (hours by default); a batch reaching a new period reloads first, from the
    sheet that ``read_sheet`` gives for the period's start (see :func:`sheet_at`).
    """
    spark = stream.sparkSession
    store = AppendStore(spark, root)

    def reload(period: int, batch_id: int) -> None:
        sheet = read_sheet(datetime.fromtimestamp(period * every_seconds, timezone.utc))
        store.append("terms", track_terms(sheet), batch_id)
        store.append("follow_sets", current_follow_set(sheet, lists, posts, accounts, mentions, store,
                                                       batch_id, dragnet), batch_id)
        store.append("reloads", spark.range(1).select(F.lit(period).cast("bigint").alias("period")), batch_id)

    def each(batch: DataFrame, batch_id: int) -> None:
        period = F.floor(F.unix_seconds("received_at") / F.lit(every_seconds))
        current = batch.agg(F.max(period).alias("p")).first()["p"]
        if current is None:
            return
        last = (store.read("reloads", "period bigint", before=batch_id, keep_batch=True)
                .orderBy(F.desc("batch")).first())
        loaded = last["batch"] if last and last["period"] == current else batch_id
        if loaded == batch_id:
            reload(current, batch_id)
        terms = collect_terms(store.read_batch("terms", loaded))
        followed = store.read_batch("follow_sets", loaded)
        flags = (subscription_flags(valid_lines(batch), terms, followed, lang)
                 .filter(F.col("by_track") | F.col("by_follow")))
        store.append("accepted", flags.select("arrival_seq", F.col("msg.id").alias("id"),
                                              F.date_trunc("hour", "received_at").alias("hour"),
                                              "by_track", "by_follow"), batch_id)
        kept = store.read_batch("accepted", batch_id).select("arrival_seq")
        lines = batch.join(kept, "arrival_seq", "left_semi")
        ingest_batch(lines, posts, accounts, store, batch_id)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def accepted(spark: SparkSession, root: str) -> DataFrame:
    return AppendStore(spark, root).read("accepted", ACCEPTED_DDL)
