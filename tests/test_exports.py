"""Sinks: exact archive batches, report files and manifests, hashtag dumps."""

import glob
import json
import os

from feedlens.operators import exports as ops
from feedlens.plans import exports as plans


def test_archive_keeps_every_row(spark, tmp_dir):
    rows = [(i, 1000 - (i % 20), json.dumps({"id": 1000 - (i % 20), "n": i})) for i in range(25)]
    raw = spark.createDataFrame(rows, "arrival_seq bigint, id bigint, json string")
    archived, remaining = ops.raw_archive(spark, raw, tmp_dir, batch_size=10, partitions=3)
    ordered = sorted((r[1], r[2]) for r in rows)
    got = sorted((r["id"], r["json"]) for r in archived.collect())
    assert got == ordered[:20]
    assert sorted((r["id"], r["json"]) for r in remaining.collect()) == ordered[20:]
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(tmp_dir, "archive", "min_id=*")))
    assert folders == [f"min_id={ordered[0][0]}", f"min_id={ordered[10][0]}"]
    lines = spark.read.text(os.path.join(tmp_dir, "archive", folders[1])).collect()
    assert sorted(r["value"] for r in lines) == sorted(j for _, j in ordered[10:20])


def test_archived_lines_lie_in_id_order(spark, tmp_dir):
    rows = [(i, i * 7919 % 5000, f'{{"n":{i}}}') for i in range(5000)]
    raw = spark.createDataFrame(rows, "arrival_seq bigint, id bigint, json string")
    ops.raw_archive(spark, raw, tmp_dir, batch_size=1000, partitions=7)
    by_id = [line for _, line in sorted((r[1], r[2]) for r in rows)]
    for first in range(0, 5000, 1000):
        parts = sorted(glob.glob(os.path.join(tmp_dir, "archive", f"min_id={first}", "part-*")))
        lines = [line for p in parts for line in open(p, encoding="utf-8").read().splitlines()]
        assert lines == by_id[first:first + 1000]


def test_number_in_order_is_a_dense_ranking(spark):
    df = spark.range(0, 1000).selectExpr("(id * 7919) % 1000 as k")
    numbered = ops.number_in_order(spark, df, ["k"], 7)
    assert sorted((r["k"], r["idx"]) for r in numbered.collect()) == [(i, i) for i in range(1000)]


def test_hashtag_pattern_counts_each_occurrence(spark):
    tags = spark.createDataFrame([(1, "Tatort"), (1, "tatort"), (2, "Tatort25"), (3, "Tatxort")],
                                 "status_id bigint, text string")
    from feedlens.schemas import ACCOUNTS_DDL, POSTS_DDL
    posts = spark.createDataFrame([], POSTS_DDL)
    posts = posts.unionByName(spark.createDataFrame([(i, 5) for i in (1, 2, 3)], "id bigint, user_id bigint"),
                              allowMissingColumns=True)
    accounts = spark.createDataFrame([], ACCOUNTS_DDL).unionByName(
        spark.createDataFrame([(5, "x")], "id bigint, screen_name string"), allowMissingColumns=True)
    got = [r["status_id"] for r in ops.hashtag_rows(tags, posts, accounts, "tatort").collect()]
    assert got == [1, 1]
    got = [r["status_id"] for r in ops.hashtag_rows(tags, posts, accounts, "t_tort%").collect()]
    assert got == [1, 1, 2]


def test_report_export_manifest_matches_files(spark, sf0001, tmp_dir):
    manifest = {r["filename"]: (r["format"], r["rows"])
                for r in plans.report_export(spark, sf0001, tmp_dir).collect()}
    assert set(manifest) == {"parteien.csv", "themen.csv", "hashtags_de.csv", "parteien_laender.csv",
                             "parteien_woche.csv", "parteien_woche.json", "personen_monat.csv"}
    head = spark.read.text(os.path.join(tmp_dir, "parteien.csv")).first()["value"]
    assert head == "tag,day,count"
    counted = spark.read.option("header", True).csv(os.path.join(tmp_dir, "parteien.csv")).count()
    assert manifest["parteien.csv"] == ("csv", counted)
    weekly = spark.read.json(os.path.join(tmp_dir, "parteien_woche.json")).count()
    assert manifest["parteien_woche.json"] == ("json", weekly)


def test_leaderboards_written_in_order(spark, sf0001, tmp_dir):
    manifest = plans.leaderboard_export(spark, sf0001, tmp_dir).collect()
    assert [r["filename"] for r in manifest] == ["aktivitaet.json", "mentions.json", "themen.json"]
    rows = [json.loads(line) for f in sorted(glob.glob(os.path.join(tmp_dir, "mentions.json", "part-*")))
            for line in open(f, encoding="utf-8")]
    assert len(rows) == manifest[1]["rows"]
    tweets = [r["tweets"] for r in rows]
    assert tweets == sorted(tweets, reverse=True)


def test_archive_of_the_feed_matches_sql(spark, sf001):
    import sqlcheck
    got = sqlcheck.spark_rows(plans.raw_archive(spark, sf001, batch_size=300))
    want = sqlcheck.duck_rows(sqlcheck.duck(sf001), ops.raw_archive_sql(300))
    assert want and sqlcheck.same_rows(got, want)


def test_saved_sql_reports(spark, sf0001, tmp_dir):
    from feedlens.sources.tables import Tables
    t = Tables(spark, sf0001)
    config = [{"filename": "authors.csv", "query": "SELECT lang, count(*) AS n FROM posts GROUP BY lang"},
              {"filename": "tags.json", "format": "json", "title": "Tags",
               "query": "SELECT tag, count(*) AS n FROM post_tags GROUP BY tag"}]
    path = os.path.join(tmp_dir, "reports.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(json.dumps(c) for c in config))
    manifest = ops.export_sql_reports(spark, {"posts": t.posts, "post_tags": t.post_tags},
                                      ops.read_report_config(spark, path), os.path.join(tmp_dir, "out"),
                                      defaults={"format": "csv", "description": "nightly"})
    got = {r["filename"]: (r["format"], r["title"], r["description"], r["rows"]) for r in manifest.collect()}
    assert got["authors.csv"] == ("csv", None, "nightly", t.posts.select("lang").distinct().count())
    assert got["tags.json"] == ("json", "Tags", "nightly", t.post_tags.select("tag").distinct().count())


def test_a_partial_batch_stays(spark, tmp_dir):
    raw = spark.createDataFrame([(i, i, f'{{"id": {i}}}') for i in range(5)], "arrival_seq bigint, id bigint, json string")
    archived, remaining = ops.raw_archive(spark, raw, tmp_dir, batch_size=6, partitions=2)
    assert archived.collect() == [] and sorted(r["id"] for r in remaining.collect()) == list(range(5))
