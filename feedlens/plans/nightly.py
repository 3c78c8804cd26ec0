"""The nightly job: take in the feed, tag and locate the grown tables, and write the reports from them.

Each stage reads the tables as the stage before left them. What a stage adds is written as a table of its own and
read together with the stored one, so nothing that is already there is copied, and a failed night can be run again.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import classify, exports, geo
from feedlens.operators.feed_job import ingest_batch, stored_with_appends
from feedlens.plans import settings as S
from feedlens.plans.exports import daily_reports
from feedlens.plans.settings import open_tables
from feedlens.schemas import ACCOUNTS_DDL, HASHTAGS_DDL, LOCATIONS_DDL, MARKS_DDL, MENTIONS_DDL, POSTS_DDL, TAGS_DDL
from feedlens.session import new_work_dir
from feedlens.sources.store import AppendStore


@dataclass(frozen=True)
class Stored:
    """The tables that the nightly job keeps up to date."""

    posts: DataFrame
    accounts: DataFrame
    post_hashtags: DataFrame
    post_mentions: DataFrame
    post_tags: DataFrame
    tag_marks: DataFrame
    place_names: DataFrame


def _written(df: DataFrame, path: str, ddl: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(ddl).parquet(path)


def ingest(feed_lines: DataFrame, stored: Stored, folder: str) -> tuple[Stored, DataFrame]:
    """Append the feed's new statuses, authors and entities; also returns the new statuses."""
    store = AppendStore(feed_lines.sparkSession, folder)
    ingest_batch(feed_lines, stored.posts, stored.accounts, store, batch_id=0)
    grown = {field: stored_with_appends(getattr(stored, field), store, name, ddl, before=1)
             for field, name, ddl in (("posts", "posts", POSTS_DDL), ("accounts", "accounts", ACCOUNTS_DDL),
                                      ("post_hashtags", "hashtags", HASHTAGS_DDL), ("post_mentions", "mentions", MENTIONS_DDL))}
    return replace(stored, **grown), store.read("posts", POSTS_DDL)


def tag(stored: Stored, late: DataFrame, rules: DataFrame, as_of: str, folder: str) -> Stored:
    """One run of the classifier; posts of ``late`` are tried with every rule, even below its mark."""
    tags = classify.classify_incremental(stored.posts, stored.accounts, rules, stored.post_tags, stored.tag_marks,
                                         as_of, S.LANGUAGE, S.CLASSIFY_DAYS, late=late)
    tags = _written(tags, os.path.join(folder, "tags"), TAGS_DDL)
    marks = _written(classify.offsets_from_matches(tags, rules), os.path.join(folder, "marks"), MARKS_DDL)
    return replace(stored, post_tags=tags, tag_marks=marks)


def refresh(stored: Stored, feed_lines: DataFrame, rules: DataFrame, gazetteer: DataFrame, folder: str,
            as_of: str = S.REPORT_AS_OF) -> Stored:
    """All stages, with their tables and reports in ``folder``; returns the refreshed tables, fit for the next night."""
    grown, late = ingest(feed_lines, stored, os.path.join(folder, "ingest"))
    tagged = tag(grown, late, rules, as_of, folder)
    places = geo.locations_refresh(tagged.accounts, tagged.place_names, gazetteer)
    located = replace(tagged, place_names=_written(places, os.path.join(folder, "places"), LOCATIONS_DDL))
    exports.export_reports(feed_lines.sparkSession, daily_reports(located), os.path.join(folder, "reports"))
    return located


def nightly_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the night over a data folder; returns the parties' shares per state from the refreshed tables."""
    t = open_tables(spark, data_dir)
    stored = Stored(t.posts, t.accounts, t.post_hashtags, t.post_mentions, t.post_tags, t.tag_marks, t.place_names)
    done = refresh(stored, t.feed_lines, t.tag_rules, t.gazetteer, out_dir or new_work_dir(spark, "nightly"))
    return geo.tag_state_share(done.posts, done.post_tags, done.accounts, done.place_names, S.PARTY_CATEGORY, S.COUNTRY_CODE,
                               normalize_key=True)
