"""Polls: sheet blocks, needles, bucket rounding and the snapshot."""

import pytest

from feedlens.operators import votes

SHEET = "row_no int, type string, filter string, label string"


def sheet(spark):
    return spark.createDataFrame([
        (1, "track", "zz", None), (2, "event", "e1", "alt"), (3, "track", "a", "A"),
        (4, "event", "e2", "E2"), (5, "track", " b ", "B"), (6, "track", "b", "B2"),
        (7, "follow", "o/s", None), (8, "event", "e1", "neu"), (9, "track", "a", "A neu")], SHEET)


def test_blocks_and_needles(spark):
    got = sorted(tuple(r) for r in votes.poll_rules(sheet(spark)).collect())
    assert got == [("e1", "neu", "a", "A neu", "#a+", "#a-"), ("e2", "E2", "b", "B", "#b+", "#b-")]


def test_needles_case_signs_and_no_boundary(spark):
    posts = spark.createDataFrame([(1, "#A+ #a+"), (2, "#a+ #a-"), (3, "#a-team"), (4, "#ab+")],
                                  "id bigint, text string").selectExpr(
        "id", "text", "timestamp'2025-02-16 20:00:00' as created_at")
    got = sorted((r["status_id"], r["sentiment"]) for r in
                 votes.vote_extract(posts, votes.poll_rules(sheet(spark))).filter("event = 'e1'").collect())
    assert got == [(1, 1), (2, -1), (2, 1), (3, -1)]


def test_buckets_round_half_to_even(spark):
    v = spark.createDataFrame([(i, "e1", "a", 1, s) for i, s in enumerate([24, 25, 35])],
                              "status_id bigint, event string, tag string, sentiment int, s long") \
        .selectExpr("status_id", "event", "tag", "sentiment", "timestamp_seconds(s) as created_at")
    rules = votes.poll_rules(sheet(spark))
    got = sorted((r["sample"], r["count"])
                 for r in votes.vote_buckets(v, rules, "e1", "1970-01-01 00:01:00", 86000, 10).collect())
    assert [(str(s)[-8:], c) for s, c in got] == [("00:00:20", 2), ("00:00:40", 1)]


def test_effective_parameters_and_unknown_event(spark):
    assert (votes.effective_length(90000), votes.effective_freq(3)) == (84600, 10)
    assert (votes.effective_length(0), votes.effective_freq(0)) == (7200, 10)
    assert (votes.effective_length(None), votes.effective_freq(None)) == (7200, 10)
    v = spark.createDataFrame([], "status_id bigint, event string, tag string, sentiment int, created_at timestamp")
    with pytest.raises(ValueError):
        votes.vote_buckets(v, votes.poll_rules(sheet(spark)), "nope", "2025-01-01 00:00:00")


def test_snapshot_without_votes(spark):
    v = spark.createDataFrame([], "status_id bigint, event string, tag string, sentiment int, created_at timestamp")
    row = votes.vote_snapshot(v, votes.poll_rules(sheet(spark)), "e1", "2025-01-01 00:00:00", 0, 0).collect()[0]
    assert (row["event_label"], row["length"], row["freq"], row["series"], row["latest"], row["version"]) == \
        ("neu", 7200, 10, [], None, "e1-7200-10-null")
