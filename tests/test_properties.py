"""Properties: incremental equals full, results independent of partitioning."""

import pytest

from feedlens.operators import classify as ops
from feedlens.plans import classify, reports, subscribe
from feedlens.sources.tables import Tables

import sqlcheck

AS_OF = "2025-03-01 06:00:00"
TAGS = "status_id bigint, tag string, category string, classified_at timestamp_ntz, regex string"
MARKS = "status_id bigint, regex string"


def keys(df):
    return set(sqlcheck.spark_rows(df.select("status_id", "tag", "category", "regex")))


@pytest.mark.parametrize("advance", ["matches", "scan"])
def test_incremental_equals_full_run(spark, sf0001, advance):
    t = Tables(spark, sf0001)
    posts = t.posts
    cut = posts.selectExpr("percentile_disc(0.5) within group (order by id) as m").first()["m"]
    empty_tags = spark.createDataFrame([], TAGS)
    empty_marks = spark.createDataFrame([], MARKS)
    first = ops.classify_incremental(posts.filter(f"id <= {cut}"), t.accounts, t.tag_rules,
                                     empty_tags, empty_marks, AS_OF)
    first = spark.createDataFrame(first.collect(), TAGS)
    if advance == "matches":
        marks = ops.offsets_from_matches(first, t.tag_rules)
    else:
        marks = ops.offsets_from_scan(posts.filter(f"id <= {cut}"), t.tag_rules, empty_marks, AS_OF)
    marks = spark.createDataFrame(marks.collect(), MARKS)
    second = ops.classify_incremental(posts, t.accounts, t.tag_rules, first, marks, AS_OF)
    full = ops.classify_regex(posts, t.accounts, t.tag_rules, AS_OF)
    assert keys(second) == keys(full) and keys(full)


@pytest.mark.parametrize("job", [reports.tag_state_share, reports.list_daily_activity, reports.top_members_timeline,
                                 classify.classify_regex, subscribe.subscription_filter, reports.top_authors])
def test_partitioning_does_not_change_results(spark, sf0001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sqlcheck.spark_rows(job(spark, sf0001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sqlcheck.spark_rows(job(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one and sqlcheck.same_rows(one, many)
