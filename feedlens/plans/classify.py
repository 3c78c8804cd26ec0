"""Named classifier jobs over a data folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.text import normalize_text
from feedlens.operators import classify as ops
from feedlens.plans import settings as S
from feedlens.plans.settings import open_tables
from feedlens.schemas import MARKS_DDL, TAGS_DDL
from feedlens.session import new_work_dir


def classify_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return ops.classify_regex(t.posts, t.accounts, t.tag_rules, S.REPORT_AS_OF,
                              S.LANGUAGE, S.CLASSIFY_DAYS)


def classify_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return ops.classify_normalized(t.posts, t.accounts, t.tag_rules, S.REPORT_AS_OF,
                                   S.LANGUAGE, S.CLASSIFY_DAYS)


def text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return t.posts.select("id", normalize_text("text").alias("norm"))


def tag_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.tag_dedup(open_tables(spark, data_dir).post_tags)


def tag_retire(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return ops.tag_retire(t.post_tags, t.tag_rules)


def offsets_from_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return ops.offsets_from_matches(t.post_tags, t.tag_rules)


def offsets_from_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return ops.offsets_from_scan(t.posts, t.tag_rules, t.tag_marks, S.REPORT_AS_OF,
                                 S.LANGUAGE, S.CLASSIFY_DAYS)


def party_mentions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    t = open_tables(spark, data_dir)
    return ops.classify_all_daily(t.posts, t.accounts, t.tag_rules, S.PARTY_CATEGORY)


def refresh_tags(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """One classifier run written out: the new tag table and the new mark table."""
    t = open_tables(spark, data_dir)
    out = out_dir or new_work_dir(spark, "tag-refresh")
    tags_path, marks_path = f"{out}/tags", f"{out}/marks"
    new_tags = ops.classify_incremental(t.posts, t.accounts, t.tag_rules, t.post_tags, t.tag_marks,
                                        S.REPORT_AS_OF, S.LANGUAGE, S.CLASSIFY_DAYS)
    new_tags.write.mode("overwrite").parquet(tags_path)
    written = spark.read.schema(TAGS_DDL).parquet(tags_path)
    ops.offsets_from_matches(written, t.tag_rules).write.mode("overwrite").parquet(marks_path)
    return {"tags": tags_path, "marks": marks_path}


def classify_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag table after one classifier run (the run also writes the new marks)."""
    paths = refresh_tags(spark, data_dir)
    return spark.read.schema(TAGS_DDL).parquet(paths["tags"])


def tag_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mark table after one classifier run (the run also writes the new tags)."""
    paths = refresh_tags(spark, data_dir)
    return spark.read.schema(MARKS_DDL).parquet(paths["marks"])
