"""Hand-built cases for the report operators."""

import pytest
from pyspark.sql import functions as F

from feedlens.operators import classify, geo, leaderboards, lists, reports
from feedlens.schemas import ACCOUNTS_DDL, POSTS_DDL

AS_OF = "2025-03-01 06:00:00"
POSTS = "id bigint, user_id bigint, created_at string, retweeted_status_id bigint, retweet_count int, " \
        "favorite_count int, lang string"
LISTS = "user_id bigint, screen_name string, list_user string, list_name string"
ACCOUNTS = "id bigint, screen_name string, name string"
TAGS = "status_id bigint, tag string, category string"


def posts(spark, rows):
    return spark.createDataFrame(rows, POSTS).selectExpr(
        "id", "user_id", "cast(created_at as timestamp) as created_at", "retweeted_status_id",
        "retweet_count", "favorite_count", "lang")


def test_silent_members_zero_then_absent(spark):
    p = posts(spark, [(1, 10, "2025-02-25 10:00:00", None, 3, 1, "de"),
                      (2, 20, "2025-02-25 11:00:00", 1, 0, 0, "de")])
    l = spark.createDataFrame([(10, "a", "o", "L"), (10, "a", "p", "L"), (30, "silent", "o", "L")], LISTS)
    got = {(r["screen_name"], r["tweets"], r["retweeted"]) for r in lists.list_activity(l, p, "L").collect()}
    assert got == {("a", 1, 2), ("silent", 0, 0)}
    recent = {r["screen_name"] for r in lists.list_activity_recent(l, p, "L", AS_OF).collect()}
    assert recent == {"a"}
    totals = lists.list_totals(l, p, "L").collect()[0]
    assert (totals["tweets"], totals["retweet_sum"], totals["favorite_sum"]) == (2, 6, 2)
    empty = lists.list_totals(l.filter("user_id = 30"), p, "L").collect()[0]
    assert (empty["tweets"], empty["retweet_sum"], empty["favorite_sum"]) == (0, None, None)


def test_account_without_posts_counts_one(spark):
    a = spark.createDataFrame([(1, "busy", "B"), (2, "quiet", "Q")], ACCOUNTS)
    p = posts(spark, [(i, 1, "2025-02-01 00:00:00", None, 0, 0, "de") for i in range(3)])
    got = {r["screen_name"]: r["count"] for r in reports.top_authors(a, p).collect()}
    assert got == {"busy": 3, "quiet": 1}


def test_frequent_accounts_sides_stay_apart(spark):
    a = spark.createDataFrame([(1, "A", "A"), (2, "B", "B")], ACCOUNTS)
    p = posts(spark, [(i, 1, "2025-02-01 00:00:00", None, 0, 0, "de") for i in range(7)]
              + [(100 + i, 2, "2025-02-01 00:00:00", None, 0, 0, "de") for i in range(5)])
    m = spark.createDataFrame([(i, "A", 1) for i in range(6)] + [(i, "B", 2) for i in range(5)],
                              "status_id bigint, screen_name string, id bigint")
    got = sorted(tuple(r) for r in reports.frequent_accounts(m, a, p).collect())
    assert got == [("A", 1, 6), ("A", 1, 7)]
    assert [tuple(r) for r in reports.dragnet_candidates(m, a, p).collect()] == [("A", 1)]


def test_weekly_window_is_strict(spark):
    p = posts(spark, [(1, 1, "2025-02-22 00:00:00", None, 0, 0, "de"),
                      (2, 1, "2025-02-22 00:00:01", None, 0, 0, "de")])
    t = spark.createDataFrame([(1, "BU", "Parteien"), (2, "BU", "Parteien")], TAGS)
    assert [tuple(r) for r in reports.tag_weekly_totals(p, t, "Parteien", AS_OF).collect()] == [("BU", 1)]


def test_leaderboard_needs_recent_use(spark):
    old = [(i, 1, "2025-02-10 10:00:00", None, 0, 0, "de") for i in range(10)]
    new = [(100, 1, "2025-02-28 10:00:00", None, 0, 0, "de")]
    p = posts(spark, old + new)
    t = spark.createDataFrame([(i, "OldLeader", "person") for i in range(10)] + [(100, "Fresh", "person")], TAGS)
    got = {(r["name"], r["tweets"]) for r in leaderboards.top_people_timeline(t, p, AS_OF).collect()}
    assert got == {("Fresh", 1)}


def test_empty_snapshot_empties_only_that_list(spark):
    l = spark.createDataFrame([(1, "a", "o", "x"), (2, "b", "o", "y"), (2, "b", "o", "y")], LISTS)
    snap = spark.createDataFrame([], "user_id bigint, screen_name string")
    got = sorted(tuple(r) for r in lists.list_replace(l, "o/x", snap).collect())
    assert got == [(2, "b", "o", "y"), (2, "b", "o", "y")]


# ---------------------------------------------------------------- one small campaign, counted by hand

@pytest.fixture(scope="module")
def campaign(spark):
    """Made up: author 1 posts twelve times on two days, 2 once, 3 never, 4 has no account; post 1 is retweeted three times."""
    rows = [(i, 1, f"2025-02-{24 if i < 5 else 25} 23:59:59", None, 0, 0, "de") for i in range(1, 13)]
    rows += [(20, 2, "2025-02-25 00:00:00", 1, 0, 0, "de"), (21, 4, "2025-02-26 10:00:00", 1, 0, 0, "en"), (22, 4, "2025-01-05 10:00:00", 1, 0, 0, "de")]
    tags = [(1, "BU", "Parteien")] * 2 + [(5, "BU", "Parteien"), (20, "SL", "Parteien"), (22, "SL", "Parteien"), (99, "SL", "Parteien"),
                                          (1, "rente", "thema"), (20, "rente", "thema"), (5, "klima", "thema"), (22, "klima", "thema")]
    return {"posts": posts(spark, rows), "tags": spark.createDataFrame(tags, TAGS),
            "accounts": spark.createDataFrame([(1, "b", "B"), (2, "a", "A"), (3, "a", "C")], ACCOUNTS),
            "lists": spark.createDataFrame([(1, "b", "o", "L"), (1, "b", "p", "L"), (2, "a", "o", "L"), (4, "x", "o", "L")], LISTS)}


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_sizes_and_tag_trends(campaign):
    p, t = campaign["posts"], campaign["tags"]
    assert rows_of(reports.corpus_counts(p, campaign["accounts"])) == [(15, 3)]
    assert rows_of(reports.tag_daily(p, t, "Parteien")) == [
        ("SL", "2025-01-05", 1), ("BU", "2025-02-24", 2), ("BU", "2025-02-25", 1), ("SL", "2025-02-25", 1)]
    assert rows_of(reports.tag_daily(p, t, "Parteien", top=2)) == [("BU", "2025-02-24", 2), ("SL", "2025-01-05", 1)]
    assert sorted(rows_of(reports.tag_daily_recent(p, t, "Parteien", AS_OF))) == [
        ("BU", "2025-02-24", 2), ("BU", "2025-02-25", 1), ("SL", "2025-02-25", 1)]
    # Ten posts have no tag; a tag of a post that isn't stored doesn't count.
    assert sorted(rows_of(reports.tag_totals(p, t)), key=str) == [("BU", 3), ("SL", 2), ("klima", 2), ("rente", 2), (None, 11)]


def test_authors_and_names(campaign):
    p, a = campaign["posts"], campaign["accounts"]
    assert rows_of(reports.active_authors(a, p)) == [("b", 1, 12)]
    assert rows_of(reports.top_screen_names(a, p)) == [("b", 12), ("a", 2)]
    assert rows_of(reports.top_screen_names(a, p, n=1)) == [("b", 12)]


def test_hashtags_keep_their_case(spark, campaign):
    tags = spark.createDataFrame([(1, "Wahl"), (1, "Wahl"), (2, "wahl"), (20, "Wahl"), (21, "Wahl"), (99, "wahl"), (3, "rente")], "status_id bigint, text string")
    assert rows_of(reports.top_hashtags(tags, campaign["posts"])) == [("Wahl", 3), ("rente", 1), ("wahl", 1)]


def test_lists_count_members_once_for_each_row(campaign):
    l, p, a = campaign["lists"], campaign["posts"], campaign["accounts"]
    assert rows_of(lists.list_top_retweeted(l, p, a, "L", n=2)) == [("b", 1, 12, 6), ("a", 2, 1, 0)]
    assert rows_of(lists.list_daily_activity(l, p, a, "L", AS_OF)) == [
        ("b", 1, 4, 6, "2025-02-24"), ("b", 1, 8, 0, "2025-02-25"), ("a", 2, 1, 0, "2025-02-25"), (None, 4, 1, 0, "2025-02-26")]


def test_timelines(campaign):
    l, p, a = campaign["lists"], campaign["posts"], campaign["accounts"]
    assert rows_of(leaderboards.top_members_timeline(l, a, p, ["L"], AS_OF, k=1)) == [("b", "B", "25.02.2025", 8, 0), ("b", "B", "24.02.2025", 4, 3)]
    assert rows_of(leaderboards.top_topics_timeline(campaign["tags"], p, AS_OF, k=1)) == [
        ("rente", 1, "24.02.2025", 0), ("rente", 1, "25.02.2025", 0)]


def test_places_in_one_country(spark):
    places = spark.createDataFrame([("berlin", "Berlin", "Berlin", "de"), ("spandau", "Berlin", "Berlin", "de"), ("köln", "Köln", "Nordrhein-Westfalen", "de"),
                                    ("wien", "Wien", "Wien", "at"), ("irgendwo", None, None, "de"), ("nirgendwo", None, None, None)],
                                   "location string, city string, state string, country_code string")
    assert rows_of(geo.locations_by_state(places)) == [("Berlin", 2), (None, 1), ("Nordrhein-Westfalen", 1)]
    assert rows_of(geo.locations_by_city(places)) == [("Berlin", 2), (None, 1), ("Köln", 1)]


def test_tags_of_retired_rules_go(spark):
    tags = spark.createDataFrame([(1, "a", "c", None, "x"), (2, "b", "c", None, "X"), (3, "b", "c", None, None)],
                                 "status_id bigint, tag string, category string, classified_at timestamp_ntz, regex string")
    rules = spark.createDataFrame([("c", "a", "x"), ("c", "a", "x"), ("c", "n", None)], "category string, tag string, regex string")
    assert [r["status_id"] for r in classify.tag_retire(tags, rules).collect()] == [1]


def test_latest_statuses_nest_their_authors(spark):
    p = spark.createDataFrame([(i, 7 if i == 3 else 8) for i in range(1, 6)], "id bigint, user_id bigint")
    a = spark.createDataFrame([(7, "seven")], "id bigint, screen_name string")

    def filled(df, ddl):
        types = dict(column.strip().split(" ", 1) for column in ddl.split(","))
        return df.withColumns({c: F.lit(None).cast(kind) for c, kind in types.items() if c not in df.columns})

    got = reports.latest_statuses(filled(p, POSTS_DDL), filled(a, ACCOUNTS_DDL), n=3).collect()
    assert [(r["id"], r["user"]["id"], r["user"]["screen_name"]) for r in got] == [(5, None, None), (4, None, None), (3, 7, "seven")]
