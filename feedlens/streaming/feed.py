"""The feed as a stream, and the stream jobs built on the batch transforms.

The feed arrives as Parquet files of ``feed_lines`` rows in a landing
folder; a file source replays it from its checkpoint, so every consumer
sees every line and a stopped consumer catches up on restart.

Sinks written from ``foreachBatch`` put each micro-batch under its batch id
and overwrite only that batch; a replayed batch therefore replaces its own
earlier attempt, and comparisons against stored rows look only at earlier
batches. Together with the source checkpoint this gives exactly-once
tables without a transactional table format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.feed_job import ingest_batch
from feedlens.functions.timefmt import wire_timestamp
from feedlens.operators.ingest import doc_rows, latest_documents, new_statuses, valid_lines
from feedlens.operators.votes import collect_poll_rules, unfold_votes, votes_in
from feedlens.schemas import DOCS_DDL, FEED_LINES_DDL, POSTS_DDL
from feedlens.sources.feed import parse_feed
from feedlens.sources.store import AppendStore

VOTED_DDL = "id bigint, votes array<struct<event:string,tag:string,sentiment:int>>, created_at timestamp"


def feed_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of feed lines from Parquet files under ``landing``."""
    reader = spark.readStream.schema(FEED_LINES_DDL)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


# ---------------------------------------------------------------- ingest

def start_ingest(stream: DataFrame, posts: DataFrame, accounts: DataFrame, root: str,
                 checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Continuously shred the feed into the store under ``root``.

    Seen status and account ids are the stored tables plus every earlier
    batch of the store, so they are remembered across restarts.
    """
    spark = stream.sparkSession
    store = AppendStore(spark, root)

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, posts, accounts, store, batch_id)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, processing_time).start()


def ingested_posts(spark: SparkSession, root: str) -> DataFrame:
    return AppendStore(spark, root).read("posts", POSTS_DDL)


# ---------------------------------------------------------------- documents

def start_doc_upsert(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Keep the latest document per id: each batch writes its per-id latest
    documents; the table is the latest per id over all batches."""
    store = AppendStore(stream.sparkSession, root)

    def each(batch: DataFrame, batch_id: int) -> None:
        store.append("doc_versions", latest_documents(doc_rows(parse_feed(batch))), batch_id)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The document table: one row per id, the delivery with the largest arrival_seq."""
    return latest_documents(AppendStore(spark, root).read("doc_versions", DOCS_DDL))


def snapshot_documents(spark: SparkSession, root: str, path: str) -> str:
    """Write the current document table as one snapshot for readers."""
    documents(spark, root).write.mode("overwrite").parquet(path)
    return path


# ---------------------------------------------------------------- votes

def start_vote_log(stream: DataFrame, rules: DataFrame, root: str, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Votes of every poll, from the first delivery of each status id.

    Each micro-batch writes the statuses that no earlier one had, with their votes. Of
    deliveries in one micro-batch the one with the smallest arrival_seq counts.
    """
    chosen = collect_poll_rules(rules)
    store = AppendStore(stream.sparkSession, root)

    def each(batch: DataFrame, batch_id: int) -> None:
        first = new_statuses(valid_lines(batch), store.read("statuses", VOTED_DDL, before=batch_id))
        store.append("statuses", first.select(
            F.col("msg.id").alias("id"), votes_in(F.col("msg.text"), chosen).alias("votes"),
            wire_timestamp(F.col("msg.created_at")).alias("created_at")), batch_id)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def vote_log(spark: SparkSession, root: str) -> DataFrame:
    """Every vote so far: (status_id, event, tag, sentiment, created_at)."""
    return unfold_votes(AppendStore(spark, root).read("statuses", VOTED_DDL))


def start_vote_buckets(stream: DataFrame, rules: DataFrame, event: str, root: str, checkpoint: str,
                       freq: int = 600, late_seconds: int = 600, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Keep one event's vote counts per centred bucket current as statuses arrive.

    Each status counts once, by its delivery of smallest arrival_seq. Statuses created more than ``late_seconds`` before the
    newest of earlier micro-batches are dropped, so only the ids of that time need to be looked up.
    Every micro-batch writes what it adds to the buckets under its batch id.
    """
    chosen = collect_poll_rules(rules, event)
    if not chosen:
        raise ValueError(f"unknown poll event {event!r}")
    store = AppendStore(stream.sparkSession, root)
    created = wire_timestamp(F.col("msg.created_at"))

    def each(batch: DataFrame, batch_id: int) -> None:
        lines, seen = valid_lines(batch), store.read("statuses", VOTED_DDL, before=batch_id)
        newest = seen.agg(F.max("created_at") - F.make_dt_interval(secs=F.lit(late_seconds))).first()[0]
        if newest is not None:
            lines, seen = lines.where(created >= F.lit(newest)), seen.where(F.col("created_at") >= F.lit(newest))
        store.append("statuses", new_statuses(lines, seen).select(
            F.col("msg.id").alias("id"), votes_in(F.col("msg.text"), chosen).alias("votes"), created.alias("created_at")), batch_id)
        sample = F.timestamp_seconds(F.floor((F.unix_seconds("created_at") + freq // 2) / freq) * freq)
        votes = unfold_votes(store.read_batch("statuses", batch_id))
        store.append("bucket_updates", votes.groupBy("tag", "sentiment", sample.alias("sample")).agg(F.count("*").alias("count")), batch_id)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def vote_bucket_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current counts: the sum of what all micro-batches added to each (tag, sentiment, sample)."""
    updates = AppendStore(spark, root).read("bucket_updates", "tag string, sentiment int, sample timestamp, count bigint")
    return updates.groupBy("tag", "sentiment", "sample").agg(F.sum("count").alias("count"))
