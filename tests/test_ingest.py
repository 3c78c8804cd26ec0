"""Ingest: verdicts, raw payloads, first deliveries, authors, entities, documents."""

import json
import os
import re

import duckdb

from feedlens.operators import ingest as ops
from feedlens.operators.feed_job import ingest_batch
from feedlens.schemas import ACCOUNTS_DDL, POSTS_DDL
from feedlens.sources.store import AppendStore

import sqlcheck

WIRE = re.compile(r"^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$")


def status_line(sid, text="hallo", user_id=7, screen_name="anna", created="Wed Feb 26 17:31:46 +0000 2025",
                name="Anna", **extra):
    """A made-up status in the wire format, for the tests."""
    doc = {"created_at": created, "id": sid, "id_str": str(sid), "text": text, "source": "web",
           "user": {"id": user_id, "id_str": str(user_id), "name": name, "screen_name": screen_name,
                    "created_at": "Tue Dec 22 03:24:11 +0000 2020"},
           "entities": {"hashtags": [], "urls": [], "user_mentions": []}}
    doc.update(extra)
    return json.dumps(doc)


def feed(spark, lines):
    rows = [(i, f"2025-02-26 18:00:{i % 60:02d}", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "arrival_seq bigint, received_at string, line string") \
        .selectExpr("arrival_seq", "cast(received_at as timestamp) as received_at", "line")


def number(v):
    return isinstance(v, int) and not isinstance(v, bool)


def brute_force(data_dir):
    """Verdicts and first deliveries of the stored feed, by plain Python."""
    con = duckdb.connect()
    lines = con.execute(f"select arrival_seq, line from '{data_dir}/feed_lines.parquet' "
                        "order by arrival_seq").fetchall()
    posts = {r[0] for r in con.execute(f"select id from '{data_dir}/posts.parquet'").fetchall()}
    accounts = {r[0] for r in con.execute(f"select id from '{data_dir}/accounts.parquet'").fetchall()}
    verdicts, raw, first, authors, latest = {}, [], {}, {}, {}
    for seq, line in lines:
        try:
            o = json.loads(line)
        except ValueError:
            verdicts[seq] = "unparsable"
            continue
        if not isinstance(o, dict):
            verdicts[seq] = "unparsable"
            continue
        if number(o.get("id")):
            raw.append((seq, o["id"], line))
            latest[o["id"]] = (seq, o.get("retweet_count") if number(o.get("retweet_count")) else None,
                               o.get("favorite_count") if number(o.get("favorite_count")) else None, line)
        numbers = [o.get("id"), o.get("retweet_count"), o.get("favorite_count")]
        if isinstance(o.get("user"), dict):
            numbers.append(o["user"].get("id"))
        if any(v is not None and not number(v) for v in numbers):
            verdicts[seq] = "unparsable"
            continue
        if o.get("id") is None:
            verdicts[seq] = "no_id"
            continue
        u = o.get("user")
        if (any(o.get(k) is None for k in ("id_str", "text", "source", "created_at", "user"))
                or u.get("id") is None or u.get("screen_name") is None or not WIRE.match(o["created_at"])):
            verdicts[seq] = "missing_field"
            continue
        verdicts[seq] = None
        first.setdefault(o["id"], o)
        authors.setdefault(u["id"], u)
    new = {i: o for i, o in first.items() if i not in posts}
    new_authors = {i: u for i, u in authors.items() if i not in accounts}
    return verdicts, raw, new, new_authors, latest


def test_ids_above_two_to_the_53_stay_exact(spark):
    big = 380000000000000001
    rows = ops.status_json_scan(feed(spark, [status_line(big)])).collect()
    assert rows[0]["id"] == big


def test_rejects_give_reasons_and_never_stop(spark):
    lines = ['{"limit":{"track":3}}', status_line(5)[:40],
             status_line(6, text=None), status_line(8, created="2025-02-28T12:00:00Z"),
             json.dumps({"id": 9, "retweet_count": "5"}), status_line(10)]
    got = {r["arrival_seq"]: (r["reason"], r["id"]) for r in ops.status_validate(feed(spark, lines)).collect()}
    assert got == {0: ("no_id", None), 1: ("unparsable", None), 2: ("missing_field", 6),
                   3: ("missing_field", 8), 4: ("unparsable", None), 5: (None, 10)}


def test_geo_missing_or_short_gives_nulls(spark):
    lines = [status_line(1, geo=None), status_line(2, geo={"coordinates": []}),
             status_line(3, geo={"coordinates": [52.5, 13.4]})]
    got = {r["id"]: (r["geo_latitude"], r["geo_longitude"])
           for r in ops.status_flatten(feed(spark, lines)).collect()}
    assert got == {1: (None, None), 2: (None, None), 3: (52.5, 13.4)}


def test_redelivery_and_rename(spark, tmp_dir):
    tags = {"hashtags": [{"text": "Wahl", "indices": [0, 5]}], "urls": [], "user_mentions": []}
    lines = [status_line(11, text="#Wahl", retweet_count=1, entities=tags),
             status_line(11, text="#Wahl", retweet_count=9, entities=tags),
             status_line(12, name="Anna Neu")]
    f = feed(spark, lines)
    empty_posts = spark.createDataFrame([], POSTS_DDL)
    empty_accounts = spark.createDataFrame([], ACCOUNTS_DDL)
    store = AppendStore(spark, os.path.join(tmp_dir, "store"))
    ingest_batch(f, empty_posts, empty_accounts, store, batch_id=0)
    assert store.read("raw", "arrival_seq bigint, id bigint, json string").count() == 3
    posts = {r["id"]: r["retweet_count"] for r in store.read("posts", POSTS_DDL).collect()}
    assert posts == {11: 1, 12: None}
    assert store.read("hashtags", "status_id bigint, text string, index_begin int, index_end int").count() == 1
    assert [r["name"] for r in store.read("accounts", ACCOUNTS_DDL).collect()] == ["Anna"]
    docs = {r["id"]: r["retweet_count"] for r in ops.status_doc_upsert(f).collect()}
    assert docs == {11: 9, 12: None}


def test_rerun_changes_only_raw(spark, sf0001, tmp_dir):
    from feedlens.sources.tables import Tables
    t = Tables(spark, sf0001)
    store = AppendStore(spark, os.path.join(tmp_dir, "store"))
    ingest_batch(t.feed_lines, t.posts, t.accounts, store, batch_id=0)
    counts = {n: store.read_batch(n, 0).count() for n in ("posts", "accounts", "hashtags", "raw")}
    ingest_batch(t.feed_lines, t.posts, t.accounts, store, batch_id=1)
    assert counts["posts"] > 0
    for n in ("posts", "accounts", "hashtags", "mentions", "urls"):
        assert store.read_batch(n, 1).count() == 0
    assert store.read_batch("raw", 1).count() == counts["raw"]
    # A retry of batch 1 replaces its own rows rather than adding to them.
    ingest_batch(t.feed_lines, t.posts, t.accounts, store, batch_id=1)
    assert store.read("raw", "arrival_seq bigint, id bigint, json string").count() == 2 * counts["raw"]


def test_validation_quarantines_rejects(spark, sf0001, tmp_dir):
    from feedlens.operators.feed_job import validate_batch
    from feedlens.sources.tables import Tables
    store = AppendStore(spark, os.path.join(tmp_dir, "store"))
    validate_batch(Tables(spark, sf0001).feed_lines, store, 0)
    verdicts = store.read("verdicts", "arrival_seq bigint, id bigint, valid boolean, reason string")
    rejects = store.read("rejects", "arrival_seq bigint, id bigint, valid boolean, reason string, line string")
    assert rejects.count() == verdicts.filter("not valid").count() > 0
    assert rejects.filter("line is null or reason is null").count() == 0


def test_lookup_reads_only_the_times_of_the_batch(spark, tmp_dir):
    """Posts of 60 distant times are stored; ids of a batch reach the scan as bounds, at most so many."""
    stored = [(t << 50) + i for t in range(1, 61) for i in range(10)]
    spark.createDataFrame([(i,) for i in stored], "id bigint").write.parquet(os.path.join(tmp_dir, "posts"))
    posts = spark.read.parquet(os.path.join(tmp_dir, "posts"))
    batch = [(5 << 50) + 2, (5 << 50) + 4, (9 << 50) + 1]
    near = ops.within_ranges(posts, "id", spark.createDataFrame([(i,) for i in batch + [None]], "_key bigint"))
    assert sorted(r["id"] for r in near.collect()) == [(5 << 50) + 2, (5 << 50) + 3, (5 << 50) + 4, (9 << 50) + 1]
    assert f"GreaterThanOrEqual(id,{batch[0]})" in near._jdf.queryExecution().toString()
    few = ops.within_ranges(posts, "id", spark.createDataFrame([(i,) for i in stored[::10]], "_key bigint"), most=3)
    assert set(stored[::10]) <= {r["id"] for r in few.collect()}
    assert ops.within_ranges(posts, "id", spark.createDataFrame([], "_key bigint")).count() == 0
