"""Named feed-selection and poll jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import subscribe as ops
from feedlens.operators.dragnet import replay_hourly
from feedlens.operators import votes
from feedlens.operators.ingest import valid_lines
from feedlens.plans import settings as S
from feedlens.plans.settings import open_tables
from feedlens.session import new_work_dir


def track_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.track_terms(open_tables(spark, data_dir).sheet_rows)


def track_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    terms = ops.collect_terms(ops.track_terms(t.sheet_rows))
    return ops.track_filter(valid_lines(t.feed_lines), terms)


def follow_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return ops.follow_ids(t.sheet_rows, t.list_members)


def follow_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return ops.follow_filter(valid_lines(t.feed_lines), ops.follow_ids(t.sheet_rows, t.list_members))


def subscription_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    terms = ops.collect_terms(ops.track_terms(t.sheet_rows))
    followed = ops.follow_ids(t.sheet_rows, t.list_members)
    return ops.subscription_filter(valid_lines(t.feed_lines), terms, followed, lang=S.LANGUAGE)


def poll_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return votes.poll_rules(open_tables(spark, data_dir).sheet_rows)


def vote_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return votes.vote_extract(t.posts, votes.poll_rules(t.sheet_rows))


def vote_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    rules = votes.poll_rules(t.sheet_rows)
    v = votes.vote_rows(t.posts, votes.collect_poll_rules(rules, S.POLL_EVENT))
    return votes.vote_buckets(v, rules, S.POLL_EVENT, S.POLL_AS_OF, S.POLL_LENGTH, S.POLL_FREQ)


def vote_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    rules = votes.poll_rules(t.sheet_rows)
    v = votes.vote_rows(t.posts, votes.collect_poll_rules(rules, S.POLL_EVENT))
    return votes.vote_snapshot(v, rules, S.POLL_EVENT, S.POLL_AS_OF, S.POLL_LENGTH, S.POLL_FREQ)


def subscription_refresh_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed hour by hour in dragnet mode; returns the accepted statuses."""
    t = open_tables(spark, data_dir)
    return replay_hourly(spark, t.feed_lines, t.posts, t.accounts, t.post_mentions, t.list_members,
                         t.sheet_rows, new_work_dir(spark, "dragnet"), lang=S.LANGUAGE)
