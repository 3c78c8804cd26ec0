"""Named report jobs over a data folder: ``job(spark, data_dir) -> DataFrame``.

Each job opens the stored tables of the folder and runs one report with the
campaign's settings (see :mod:`feedlens.plans.settings`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import geo, leaderboards, lists, reports
from feedlens.plans import settings as S
from feedlens.plans.settings import open_tables


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return reports.corpus_counts(t.posts, t.accounts)


def tag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return reports.tag_daily(t.posts, t.post_tags, S.PARTY_CATEGORY)


def tag_daily_top(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return reports.tag_daily(t.posts, t.post_tags, S.PEOPLE_CATEGORY, top=20)


def tag_daily_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return reports.tag_daily_recent(t.posts, t.post_tags, S.PARTY_CATEGORY, S.REPORT_AS_OF, weeks=4)


def tag_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return reports.tag_weekly_totals(t.posts, t.post_tags, S.PARTY_CATEGORY, S.REPORT_AS_OF, weeks=1)


def tag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return reports.tag_totals(t.posts, t.post_tags)


def active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return reports.active_authors(t.accounts, t.posts, more_than=10)


def top_screen_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return reports.top_screen_names(t.accounts, t.posts, n=30)


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return reports.top_authors(t.accounts, t.posts, n=30)


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return reports.top_hashtags(t.post_hashtags, t.posts, lang=S.LANGUAGE, n=20)


def frequent_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return reports.frequent_accounts(t.post_mentions, t.accounts, t.posts, more_than=5)


def dragnet_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return reports.dragnet_candidates(t.post_mentions, t.accounts, t.posts, more_than=5, limit=80000)


def list_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return lists.list_activity(t.list_members, t.posts, S.RANKED_LIST)


def list_activity_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return lists.list_activity_recent(t.list_members, t.posts, S.RANKED_LIST, S.REPORT_AS_OF, weeks=1)


def list_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return lists.list_totals(t.list_members, t.posts, S.RANKED_LIST)


def list_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return lists.list_daily_activity(t.list_members, t.posts, t.accounts, S.REGIONAL_LIST,
                                     S.REPORT_AS_OF, weeks=4)


def list_top_retweeted(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return lists.list_top_retweeted(t.list_members, t.posts, t.accounts, S.RANKED_LIST, n=10)


def top_members_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return leaderboards.top_members_timeline(t.list_members, t.accounts, t.posts,
                                             [S.RANKED_LIST, S.REGIONAL_LIST], S.REPORT_AS_OF, k=15)


def top_people_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return leaderboards.top_people_timeline(t.post_tags, t.posts, S.REPORT_AS_OF, k=15)


def top_topics_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return leaderboards.top_topics_timeline(t.post_tags, t.posts, S.REPORT_AS_OF, k=15)


def locations_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return geo.locations_pending(t.accounts, t.place_names)


def locations_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return geo.locations_coordinates(geo.locations_pending(t.accounts, t.place_names))


def locations_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    pending = geo.locations_pending(t.accounts, t.place_names)
    resolved = geo.locations_coordinates(pending).select("location")
    rest = pending.join(resolved, "location", "left_anti")
    return geo.locations_geocode(rest, t.gazetteer)


def locations_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return geo.locations_by_state(t.place_names, S.COUNTRY_CODE)


def locations_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return geo.locations_by_city(t.place_names, S.COUNTRY_CODE)


def tag_state_share(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return geo.tag_state_share(t.posts, t.post_tags, t.accounts, t.place_names,
                               S.PARTY_CATEGORY, S.COUNTRY_CODE, normalize_key=False)


def tag_state_share_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return geo.tag_state_share(t.posts, t.post_tags, t.accounts, t.place_names,
                               S.PARTY_CATEGORY, S.COUNTRY_CODE, normalize_key=True)


def latest_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return reports.latest_statuses(t.posts, t.accounts, n=20)
