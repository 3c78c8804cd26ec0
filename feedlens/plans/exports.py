"""Named export jobs: report files, leaderboards, the raw archive, hashtag dumps,
and the jobs that write refreshed tables (locations, lists, backfill)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import exports as ops
from feedlens.operators import geo, leaderboards, reports
from feedlens.operators.ingest import raw_store as raw_rows_of
from feedlens.operators.lists import list_replace
from feedlens.operators.feed_job import ingest_batch
from feedlens.operators.subscribe import search_backfill
from feedlens.operators.ingest import valid_lines
from feedlens.plans import settings as S
from feedlens.plans.settings import open_tables
from feedlens.schemas import LISTS_DDL, LOCATIONS_DDL
from feedlens.session import new_work_dir
from feedlens.sources.store import AppendStore

# The three leaderboards with their titles and descriptions.
LEADERBOARDS = (
    ("aktivitaet.json", "Aktivste Listenmitglieder",
     "Tägliche Tweets und Retweets der 15 Mitglieder mit den meisten Tweets und Retweets "
     "der letzten 7 Tage, über 28 Tage"),
    ("mentions.json", "Meistgenannte Personen",
     "Tägliche Nennungen der 15 in den letzten 7 Tagen meistgenannten Personen, über 28 Tage"),
    ("themen.json", "Meistgenannte Themen",
     "Tägliche Nennungen der 15 in den letzten 7 Tagen häufigsten Themen, über 28 Tage"),
)


def daily_reports(t) -> list[ops.Report]:
    """The daily export set."""
    return [
        ops.Report("parteien.csv", "csv", lambda: reports.tag_daily(t.posts, t.post_tags, S.PARTY_CATEGORY)),
        ops.Report("themen.csv", "csv", lambda: reports.tag_daily(t.posts, t.post_tags, S.TOPIC_CATEGORY)),
        ops.Report("hashtags_de.csv", "csv", lambda: reports.top_hashtags(t.post_hashtags, t.posts, S.LANGUAGE, 20)),
        ops.Report("parteien_laender.csv", "csv", lambda: geo.tag_state_share(
            t.posts, t.post_tags, t.accounts, t.place_names, S.PARTY_CATEGORY, S.COUNTRY_CODE)),
        ops.Report("parteien_woche.csv", "csv", lambda: reports.tag_weekly_totals(
            t.posts, t.post_tags, S.PARTY_CATEGORY, S.REPORT_AS_OF, 1)),
        ops.Report("parteien_woche.json", "json", lambda: reports.tag_weekly_totals(
            t.posts, t.post_tags, S.PARTY_CATEGORY, S.REPORT_AS_OF, 1)),
        ops.Report("personen_monat.csv", "csv", lambda: reports.tag_daily_recent(
            t.posts, t.post_tags, S.PEOPLE_CATEGORY, S.REPORT_AS_OF, 4)),
    ]


def report_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily export set; returns the manifest (filename, format, rows)."""
    t = open_tables(spark, data_dir)
    out = out_dir or new_work_dir(spark, "reports")
    return ops.export_reports(spark, daily_reports(t), out)


def leaderboard_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three leaderboards; returns the manifest (filename, title, description, rows)."""
    t = open_tables(spark, data_dir)
    out = out_dir or new_work_dir(spark, "leaderboards")
    builders = {
        "aktivitaet.json": lambda: leaderboards.top_members_timeline(
            t.list_members, t.accounts, t.posts, [S.RANKED_LIST, S.REGIONAL_LIST], S.REPORT_AS_OF, 15),
        "mentions.json": lambda: leaderboards.top_people_timeline(t.post_tags, t.posts, S.REPORT_AS_OF, 15),
        "themen.json": lambda: leaderboards.top_topics_timeline(t.post_tags, t.posts, S.REPORT_AS_OF, 15),
    }
    boards = [ops.Report(name, "json", builders[name], title, desc) for name, title, desc in LEADERBOARDS]
    return ops.export_reports(spark, boards, out, with_titles=True)


def raw_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                batch_size: int = 10000) -> DataFrame:
    """Archive full batches of the raw payloads of the feed; returns the archived rows."""
    t = open_tables(spark, data_dir)
    out = out_dir or new_work_dir(spark, "archive")
    archived, _ = ops.raw_archive(spark, raw_rows_of(t.feed_lines), out, batch_size)
    return archived.select("min_id", "id", "json")


def hashtag_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   pattern: str = "wahlkampf") -> DataFrame:
    """Dump every status carrying a hashtag like ``pattern`` as JSON lines."""
    t = open_tables(spark, data_dir)
    out = out_dir or new_work_dir(spark, "hashtag")
    return ops.hashtag_export(t.post_hashtags, t.posts, t.accounts, pattern, os.path.join(out, pattern))


def locations_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resolve pending locations and write the refreshed location table."""
    t = open_tables(spark, data_dir)
    out = out_dir or new_work_dir(spark, "locations")
    geo.locations_refresh(t.accounts, t.place_names, t.gazetteer).write.mode("overwrite").parquet(out)
    return spark.read.schema(LOCATIONS_DDL).parquet(out)


def replace_list(spark: SparkSession, lists: DataFrame, ref: str, members: DataFrame,
                 out_dir: str | None = None) -> DataFrame:
    """Write the list table with list ``ref`` replaced by ``members``."""
    out = out_dir or new_work_dir(spark, "lists")
    list_replace(lists, ref, members).write.mode("overwrite").parquet(out)
    return spark.read.schema(LISTS_DDL).parquet(out)


def backfill(spark: SparkSession, data_dir: str, searches: DataFrame, min_id: int,
             store_root: str | None = None) -> DataFrame:
    """Recover archived statuses matching the active searches and ingest them.

    The recovered lines go through the normal ingest job, so they are
    validated, stored once and shredded like live traffic. Returns
    (id, created_at, searches) per recovered status.
    """
    t = open_tables(spark, data_dir)
    found = search_backfill(valid_lines(t.feed_lines), searches, min_id, S.LANGUAGE)
    root = store_root or new_work_dir(spark, "backfill")
    found.select("id", "created_at", "searches", "arrival_seq", "received_at", "line") \
        .write.mode("overwrite").parquet(os.path.join(root, "recovered"))
    recovered = spark.read.parquet(os.path.join(root, "recovered"))
    ingest_batch(recovered.select("arrival_seq", "received_at", "line"), t.posts, t.accounts,
                 AppendStore(spark, os.path.join(root, "store")), batch_id=0)
    return recovered.select("id", "created_at", "searches")
