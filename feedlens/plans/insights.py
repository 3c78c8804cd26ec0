"""Named jobs on accounts' impact, conversations and topics: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import influence, profiles, terms, threads
from feedlens.operators.ingest import valid_lines
from feedlens.operators.subscribe import follow_ids
from feedlens.plans import settings as S
from feedlens.plans.settings import open_tables


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation among the stored posts."""
    return threads.reply_threads(open_tables(spark, data_dir).posts)


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """All accounts by their influence in the network of retweets, replies and mentions."""
    t = open_tables(spark, data_dir)
    return influence.influence_rank(influence.attention(t.posts, t.post_mentions))


def account_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly posts of the followed accounts, and the reactions that these accounts draw."""
    t = open_tables(spark, data_dir)
    return influence.account_impact(t.posts, t.post_mentions, follow_ids(t.sheet_rows, t.list_members))


def account_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each followed account writes about more than the other followed accounts."""
    t = open_tables(spark, data_dir)
    return terms.account_terms(t.posts, follow_ids(t.sheet_rows, t.list_members))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's terms against what the week before would lead one to expect."""
    return terms.trending_terms(open_tables(spark, data_dir).posts, S.LANGUAGE)


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which followed accounts reach the same people."""
    t = open_tables(spark, data_dir)
    return influence.audience_overlap(t.posts, t.post_mentions, follow_ids(t.sheet_rows, t.list_members))


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each account's profile."""
    t = open_tables(spark, data_dir)
    return profiles.profile_history(t.accounts, valid_lines(t.feed_lines))
