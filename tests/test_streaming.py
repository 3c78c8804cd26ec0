"""Streams over a landing folder, across restarts, against their batch forms."""

import os


from feedlens.operators import ingest as ops
from feedlens.operators import votes
from feedlens.operators.dragnet import replay_hourly
from feedlens.schemas import ACCOUNTS_DDL, MENTIONS_DDL, POSTS_DDL
from feedlens.streaming import feed as streams
from feedlens.streaming import subscription

from test_ingest import status_line

SHEET = "row_no int, type string, filter string, label string"
LISTS = "user_id bigint, screen_name string, list_user string, list_name string"


def wire(seconds):
    """Wire-format time of 2025-02-16 20:00:00 UTC plus ``seconds``."""
    import datetime as dt
    t = dt.datetime(2025, 2, 16, 20, 0, 0) + dt.timedelta(seconds=seconds)
    return t.strftime("%a %b %d %H:%M:%S +0000 %Y")


def land(spark, landing, part, rows):
    """Write one made-up chunk of feed lines (arrival_seq, received_at, line)."""
    df = spark.createDataFrame(rows, "arrival_seq bigint, received_at string, line string").selectExpr(
        "arrival_seq", "cast(received_at as timestamp) as received_at", "line")
    df.coalesce(1).write.parquet(os.path.join(landing, f"part-{part:04d}"))


def chunks():
    tags = {"hashtags": [{"text": "x", "indices": [0, 2]}], "urls": [], "user_mentions": []}
    first = [(0, "2025-02-16 20:00:00", status_line(1, text="#x #bu+", entities=tags, created=wire(0))),
             (1, "2025-02-16 20:00:01", status_line(2, text="#bu-", user_id=8, created=wire(10))),
             (2, "2025-02-16 20:00:02", '{"limit":{"track":1}}')]
    second = [(3, "2025-02-16 20:10:00", status_line(1, text="#x #bu+", entities=tags, created=wire(0),
                                                     retweet_count=5)),
              (4, "2025-02-16 20:10:01", status_line(3, text="#bu+ #bu-", user_id=9, created=wire(700)))]
    return first, second


def test_ingest_and_documents_survive_a_restart(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    first, second = chunks()
    posts, accounts = spark.createDataFrame([], POSTS_DDL), spark.createDataFrame([], ACCOUNTS_DDL)
    root, ckpt = os.path.join(tmp_dir, "store"), os.path.join(tmp_dir, "ckpt")
    droot, dckpt = os.path.join(tmp_dir, "docs"), os.path.join(tmp_dir, "dckpt")
    for part, rows in enumerate((first, second)):
        land(spark, landing, part, rows)
        src = streams.feed_stream(spark, os.path.join(landing, "*"), files_per_trigger=1)
        streams.start_ingest(src, posts, accounts, root, ckpt).awaitTermination()
        streams.start_doc_upsert(src, droot, dckpt).awaitTermination()
    got = sorted((r["id"], r["retweet_count"]) for r in streams.ingested_posts(spark, root).collect())
    assert got == [(1, None), (2, None), (3, None)]
    docs = {r["id"]: r["retweet_count"] for r in streams.documents(spark, droot).collect()}
    assert docs == {1: 5, 2: None, 3: None}
    snapshot = streams.snapshot_documents(spark, droot, os.path.join(tmp_dir, "docs-snapshot"))
    assert {r["id"]: r["retweet_count"] for r in spark.read.parquet(snapshot).collect()} == docs
    from feedlens.sources.store import AppendStore
    store = AppendStore(spark, root)
    assert store.read("hashtags", "status_id bigint, text string, index_begin int, index_end int").count() == 1
    assert store.read("raw", "arrival_seq bigint, id bigint, json string").count() == 4


def test_live_buckets_centre_labels_and_count_each_status_once(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    sheet = spark.createDataFrame([(1, "event", "e", "E"), (2, "track", "bu", "BU")], SHEET)
    rules = votes.poll_rules(sheet)
    rows = [(i, "2025-02-16 21:00:00", status_line(i + 1, text="#bu+", created=wire(s)))
            for i, s in enumerate([24, 25, 35])]
    rows.append((3, "2025-02-16 21:00:01", status_line(1, text="#bu+", created=wire(24))))
    root, ckpt = os.path.join(tmp_dir, "store"), os.path.join(tmp_dir, "ckpt")
    land(spark, landing, 0, rows[:2])
    src = streams.feed_stream(spark, os.path.join(landing, "*"), files_per_trigger=1)
    streams.start_vote_buckets(src, rules, "e", root, ckpt, freq=10).awaitTermination()
    land(spark, landing, 1, rows[2:])
    src = streams.feed_stream(spark, os.path.join(landing, "*"), files_per_trigger=1)
    streams.start_vote_buckets(src, rules, "e", root, ckpt, freq=10).awaitTermination()
    got = sorted((str(r["sample"])[-8:], r["count"]) for r in streams.vote_bucket_counts(spark, root).collect())
    assert got == [("20:00:20", 1), ("20:00:30", 1), ("20:00:40", 1)]


def test_fanout_votes_equal_batch_votes(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    first, second = chunks()
    sheet = spark.createDataFrame([(1, "event", "e", "E"), (2, "track", "bu", "BU")], SHEET)
    rules = votes.poll_rules(sheet)
    path, ckpt = os.path.join(tmp_dir, "votes"), os.path.join(tmp_dir, "ckpt")
    for part, rows in enumerate((first, second)):
        land(spark, landing, part, rows)
        src = streams.feed_stream(spark, os.path.join(landing, "*"), files_per_trigger=1)
        streams.start_vote_log(src, rules, path, ckpt).awaitTermination()
    got = sorted((r["status_id"], r["sentiment"]) for r in streams.vote_log(spark, path).collect())
    assert got == [(1, 1), (2, -1), (3, -1), (3, 1)]


def test_votes_come_from_the_first_delivery(spark, tmp_dir):
    """Made-up deliveries of one status whose text changes; the later one stands first in its file."""
    landing, path, ckpt = (os.path.join(tmp_dir, x) for x in ("landing", "votes", "ckpt"))
    sheet = spark.createDataFrame([(1, "event", "e", "E"), (2, "track", "bu", "BU")], SHEET)
    land(spark, landing, 0, [(5, "2025-02-16 20:00:05", status_line(1, text="#bu-", created=wire(0))),
                             (4, "2025-02-16 20:00:04", status_line(1, text="#bu+", created=wire(0)))])
    src = streams.feed_stream(spark, os.path.join(landing, "*"))
    streams.start_vote_log(src, votes.poll_rules(sheet), path, ckpt).awaitTermination()
    assert [(r["status_id"], r["sentiment"]) for r in streams.vote_log(spark, path).collect()] == [(1, 1)]


def test_live_filter_takes_new_terms_with_the_next_hour(spark, tmp_dir):
    """The sheet changes within an hour, and the stream is restarted after each chunk."""
    landing, root, ckpt = (os.path.join(tmp_dir, x) for x in ("landing", "store", "ckpt"))
    posts, accounts = spark.createDataFrame([], POSTS_DDL), spark.createDataFrame([], ACCOUNTS_DDL)
    mentions, lists = spark.createDataFrame([], MENTIONS_DDL), spark.createDataFrame([], LISTS)
    chunks = [("alt", "18:05:00", ["alt"]), ("neu", "18:30:00", ["alt", "neu"]), ("neu", "19:01:00", ["alt", "neu"])]
    n = 0
    for part, (term, time, texts) in enumerate(chunks):
        land(spark, landing, part, [(n + i, f"2025-02-26 {time}", status_line(n + i + 1, text=text)) for i, text in enumerate(texts)])
        n += len(texts)
        sheet = spark.createDataFrame([(1, "track", term, None)], SHEET)
        src = streams.feed_stream(spark, os.path.join(landing, "*"), files_per_trigger=1)
        subscription.start_subscription_refresh(src, lambda hour, sheet=sheet: sheet, lists, posts, accounts, mentions,
                                                root, ckpt, lang=None, dragnet=False).awaitTermination()
    assert sorted(r["id"] for r in subscription.accepted(spark, root).collect()) == [1, 2, 5]


def test_dragnet_widens_from_accepted_statuses(spark, tmp_dir):
    """Account 50 is mentioned five times in storage; a followed author's post
    in hour 0 mentions it a sixth time, so its own posts pass from hour 1 on."""
    mention = {"hashtags": [], "urls": [],
               "user_mentions": [{"screen_name": "fifty", "name": "F", "id": 50, "id_str": "50",
                                  "indices": [0, 6]}]}
    rows = [(0, "2025-02-26 18:05:00", status_line(100, text="@fifty hallo", user_id=7, lang="de",
                                                    entities=mention)),
            (1, "2025-02-26 18:06:00", status_line(101, text="erste", user_id=50, screen_name="fifty",
                                                    lang="de")),
            (2, "2025-02-26 19:01:00", status_line(102, text="zweite", user_id=50, screen_name="fifty",
                                                    lang="de"))]
    lines = spark.createDataFrame(rows, "arrival_seq bigint, received_at string, line string").selectExpr(
        "arrival_seq", "cast(received_at as timestamp) as received_at", "line")
    posts = spark.createDataFrame([], POSTS_DDL)
    accounts = spark.createDataFrame([], ACCOUNTS_DDL)
    mentions = spark.createDataFrame([(i, "fifty", "F", 50, "50", 0, 6) for i in range(5)], MENTIONS_DDL)
    lists = spark.createDataFrame([(7, "seven", "o", "s")], LISTS)
    sheet = spark.createDataFrame([(1, "track", "zzz", None), (2, "follow", "o/s", None)], SHEET)
    got = replay_hourly(spark, lines, posts, accounts, mentions, lists, sheet, tmp_dir, lang="de")
    assert sorted((r["id"], str(r["hour"])[-8:], r["by_follow"]) for r in got.collect()) == [
        (100, "18:00:00", True), (102, "19:00:00", True)]
    assert ops.valid_lines(lines).count() == 3


def test_a_redelivery_in_the_same_batch_changes_no_bucket(spark, tmp_dir):
    """Made-up deliveries: the text of status 1 changes, the later one stands first in its file; status 2 comes again in a later batch."""
    landing, root, ckpt = (os.path.join(tmp_dir, x) for x in ("landing", "store", "ckpt"))
    rules = votes.poll_rules(spark.createDataFrame([(1, "event", "e", "E"), (2, "track", "bu", "BU")], SHEET))
    land(spark, landing, 0, [(5, "2025-02-16 20:00:05", status_line(1, text="#bu-", created=wire(0))),
                             (4, "2025-02-16 20:00:04", status_line(1, text="#bu+", created=wire(0))),
                             (6, "2025-02-16 20:00:06", status_line(2, text="nichts", created=wire(1)))])
    land(spark, landing, 1, [(7, "2025-02-16 20:00:07", status_line(2, text="#bu+", created=wire(1)))])
    src = streams.feed_stream(spark, os.path.join(landing, "*"), files_per_trigger=1)
    streams.start_vote_buckets(src, rules, "e", root, ckpt).awaitTermination()
    assert [(r["sentiment"], r["count"]) for r in streams.vote_bucket_counts(spark, root).collect()] == [(1, 1)]


def test_each_hour_has_the_terms_of_its_last_save(spark, tmp_dir):
    """Two saves in one hour, one exactly on an hour, one nearly empty, and no save before the first hour."""
    landing, root, ckpt = (os.path.join(tmp_dir, x) for x in ("landing", "store", "ckpt"))
    saves = spark.createDataFrame([
        (1, "2025-02-26 18:10:00", "track", "", None), (2, "2025-02-26 18:20:00", "track", "Alt, wahl", None),
        (3, "2025-02-26 20:00:00", "track", "neu", None), (4, "2025-02-26 20:30:00", "event", "x", None)],
        "entry_no bigint, saved_at string, type string, filter string, label string").selectExpr(
            "entry_no", "cast(saved_at as timestamp) as saved_at", "type", "filter", "label")
    rows = [(i, f"2025-02-26 {time}", status_line(i % 3 + 1, text="#Alt neu wahl")) for i, time in
            enumerate(["18:30:00", "19:00:00", "19:59:59", "20:00:00", "20:45:00", "21:00:00"])]
    for part, some in enumerate((rows[:1], rows[1:4], rows[4:])):
        land(spark, landing, part, some)
        src = streams.feed_stream(spark, os.path.join(landing, "*"), files_per_trigger=1)
        subscription.start_term_filter(src, lambda: saves, root, ckpt).awaitTermination()
    got = {r["arrival_seq"]: (str(r["saved_at"])[-8:], r["matched_terms"]) for r in subscription.matched(spark, root).collect()}
    assert got == {1: ("18:20:00", ["alt", "wahl"]), 2: ("18:20:00", ["alt", "wahl"]), 3: ("20:00:00", ["neu"]), 4: ("20:00:00", ["neu"])}
