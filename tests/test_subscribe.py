"""Feed selection: tracked terms, follows, the language filter and the backfill matcher."""

import json

from feedlens.operators import subscribe as ops
from feedlens.operators.ingest import valid_lines

from test_ingest import feed, status_line

SHEET = "row_no int, type string, filter string, label string"


def test_terms_split_trim_lower_dedupe_and_cap(spark):
    sheet = spark.createDataFrame([(1, "track", " CDU, spd,cdu", None), (2, "track", "", None),
                                   (3, "follow", "a/b", None), (4, "track", "\tGrüne ,SPD", None)], SHEET)
    assert [tuple(r) for r in ops.track_terms(sheet).collect()] == [(1, "cdu"), (2, "spd"), (3, "grüne")]
    assert [tuple(r) for r in ops.track_terms(sheet, max_terms=2).collect()] == [(1, "cdu"), (2, "spd")]


def test_term_matches_words_and_hashtags(spark):
    lines = [status_line(1, text="#CDU+ vorn"), status_line(2, text="cdux"),
             status_line(3, text="Soziale und Linke"),
             status_line(4, text="link", entities={"urls": [{"expanded_url": "https://x.org/cdu"}],
                                                   "hashtags": [], "user_mentions": []})]
    got = {r["id"]: r["matched_terms"] for r in
           ops.track_filter(valid_lines(feed(spark, lines)), ["cdu", "linke soziale"]).collect()}
    assert got == {1: ["cdu"], 3: ["linke soziale"], 4: ["cdu"]}


def test_follow_roles_and_language(spark):
    lists = spark.createDataFrame([(7, "a", "o", "s"), (8, "b", "o", "s"), (9, "c", "x", "s")],
                                  "user_id bigint, screen_name string, list_user string, list_name string")
    sheet = spark.createDataFrame([(1, "follow", " o / s ", None), (2, "follow", "nolist", None)], SHEET)
    ids = [tuple(r) for r in ops.follow_ids(sheet, lists).collect()]
    assert ids == [(7, 1), (8, 1)]
    lines = [status_line(1, user_id=7, lang="de"),
             status_line(2, user_id=1, lang="de", retweeted_status={"id": 5, "user": {"id": 8}}),
             status_line(3, user_id=1, lang="en", in_reply_to_user_id=8),
             status_line(4, user_id=1, lang="de")]
    valid = valid_lines(feed(spark, lines))
    flags = {r["id"]: (r["by_author"], r["by_retweet"], r["by_reply"])
             for r in ops.follow_filter(valid, ops.follow_ids(sheet, lists)).collect()}
    assert flags == {1: (True, False, False), 2: (False, True, False), 3: (False, False, True)}
    kept = {r["id"] for r in ops.subscription_filter(valid, [], ops.follow_ids(sheet, lists), "de").collect()}
    assert kept == {1, 2}
    anylang = {r["id"] for r in ops.subscription_filter(valid, [], ops.follow_ids(sheet, lists), "").collect()}
    assert anylang == {1, 2, 3}


def test_backfill_first_delivery_floor_and_names(spark):
    searches = spark.createDataFrame([("P", "Union", ["Bürgerunion", " BU "]), ("P inaktiv", "Alt", ["bu"])],
                                     "type string, name string, terms array<string>")
    lines = [status_line(10, text="#bu+", lang="de"), status_line(10, text="#bu+", lang="de"),
             status_line(5, text="bu", lang="de"), status_line(11, text="bu", lang="en"),
             status_line(12, text="Die Bürgerunion", lang="de")]
    got = {r["id"]: r["searches"] for r in
           ops.search_backfill(valid_lines(feed(spark, lines)), searches, min_id=10).collect()}
    assert got == {10: ["Union"], 12: ["Union"]}
    assert json.loads(status_line(1))["id"] == 1


def test_dragnet_follow_set_order_and_cap(spark):
    base = spark.createDataFrame([(9, 1), (3, 1), (5, 2)], "user_id bigint, first_row int")
    cand = spark.createDataFrame([("x", 1), ("y", 3), ("z", 2), ("n", None)], "name string, id bigint")
    got = [r["user_id"] for r in ops.dragnet_follow_set(base, cand).collect()]
    assert got == [3, 9, 5, 1, 2]
    assert [r["user_id"] for r in ops.dragnet_follow_set(base, cand, max_ids=4).collect()] == [3, 9, 5, 1]
