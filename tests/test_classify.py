"""Rule tagging: case handling, normalisation, searches, incremental runs, marks."""

import re

import duckdb

from feedlens.functions.text import normalize_one
from feedlens.operators import classify as ops
from feedlens.plans import classify as plans

import sqlcheck

AS_OF = "2025-03-01 06:00:00"
RULES = "category string, tag string, regex string"
POSTS = "id bigint, user_id bigint, text string, lang string, created_at timestamp"
ACCOUNTS = "id bigint, name string, screen_name string"
TAGS = "status_id bigint, tag string, category string, classified_at timestamp_ntz, regex string"


def posts(spark, rows):
    return spark.createDataFrame(
        [(i, u, t, "de", None) for i, u, t in rows], POSTS.replace("timestamp", "string")
    ).selectExpr("id", "user_id", "text", "lang", "timestamp'2025-02-20 10:00:00' as created_at")


def test_text_normalize_examples():
    cases = {"Grüße, #Wahl!": "gruße wahl", "geht's": "gehts", "a+b": "ab", "a_b": "a b",
             "ﬁn": "fin", None: None, "  Ä  b  ": "a b"}
    for text, want in cases.items():
        assert normalize_one(text) == want


def test_normalize_udf_keeps_no_marks_or_doubled_spaces(spark, sf001):
    got = [r[1] for r in sqlcheck.spark_rows(plans.text_normalize(spark, sf001))]
    assert got and all(v is None or ("  " not in v and v == v.strip() and "#" not in v) for v in got)


def test_case_folding_and_normalised_matching(spark):
    p = posts(spark, [(1, 10, "GRÜNE vorn"), (2, 99, "grüne ohne Konto")])
    a = spark.createDataFrame([(10, "x", "y")], ACCOUNTS)
    rules = spark.createDataFrame([("P", "G1", "grüne"), ("P", "G2", "grune"), ("P", "G1", "grüne"),
                                   ("P", "bad", "steuer(n|reform")], RULES)
    regex_tags = {(r["status_id"], r["tag"]) for r in ops.classify_regex(p, a, rules, AS_OF).collect()}
    assert regex_tags == {(1, "G1"), (2, "G1")}
    norm_tags = {(r["status_id"], r["tag"]) for r in ops.classify_normalized(p, a, rules, AS_OF).collect()}
    assert norm_tags == {(1, "G2")}


def test_author_name_matches(spark):
    p = posts(spark, [(1, 10, "nichts"), (2, 11, "nichts")])
    a = spark.createDataFrame([(10, "Die Grünen", "x"), (11, "y", "gruene_fan")], ACCOUNTS)
    rules = spark.createDataFrame([("P", "G", "gr(ü|ue)ne")], RULES)
    assert {r["status_id"] for r in ops.classify_regex(p, a, rules, AS_OF).collect()} == {1, 2}


def test_normalized_against_python(spark, sf0001):
    """classify_normalized on a small scale against a brute force with Python's re."""
    con = duckdb.connect()
    rows = con.execute(f"""
        select p.id, p.text, a.name, a.screen_name from '{sf0001}/posts.parquet' p
        join '{sf0001}/accounts.parquet' a on a.id = p.user_id
        where p.lang = 'de' and p.created_at > timestamptz '2025-02-01 06:00:00+00'""").fetchall()
    rules = set(con.execute(f"select category, tag, regex from '{sf0001}/tag_rules.parquet'").fetchall())
    valid = []
    for c, t, rx in rules:
        try:
            valid.append((c, t, rx, re.compile(rx)))
        except re.error:
            pass
    want = {(i, c, t, rx) for i, text, name, sn in rows for c, t, rx, pat in valid
            if any(v is not None and pat.search(v) for v in map(normalize_one, (text, name, sn)))}
    got = set(sqlcheck.spark_rows(plans.classify_normalized(spark, sf0001)))
    assert got == want and want


def test_search_rules_compile_as_described(spark):
    searches = spark.createDataFrame(
        [("Parteien", "Ampel", ["Rot-Grün", " Anna Muster "]), ("person inaktiv", "X", ["y"]),
         ("Themen", "Leer", [])], "type string, name string, terms array<string>")
    got = [tuple(r) for r in ops.search_rules(searches).collect()]
    assert got == [("Parteien", "Ampel", r"(anna.*muster|rot\-grün)")]


def test_incremental_respects_marks(spark):
    p = posts(spark, [(9, 1, "cdu"), (10, 1, "cdu"), (11, 1, "cdu")])
    a = spark.createDataFrame([], ACCOUNTS)
    rules = spark.createDataFrame([("P", "CDU", "cdu"), ("P", "NEU", "c.u")], RULES)
    marks = spark.createDataFrame([(10, "cdu")], "status_id bigint, regex string")
    tags = spark.createDataFrame([], TAGS)
    out = ops.classify_incremental(p, a, rules, tags, marks, AS_OF)
    got = {(r["status_id"], r["regex"]) for r in out.collect()}
    assert got == {(11, "cdu"), (9, "c.u"), (10, "c.u"), (11, "c.u")}
    advanced = {r["regex"]: r["status_id"] for r in ops.offsets_from_matches(out, rules).collect()}
    assert advanced == {"cdu": 11, "c.u": 11}


def test_offsets_from_scan_and_matches(spark):
    p = posts(spark, [(i, 1, "x cdu" if i == 4 else "x") for i in range(1, 10)])
    rules = spark.createDataFrame([("P", "CDU", "cdu")], RULES)
    marks = spark.createDataFrame([], "status_id bigint, regex string")
    tags = ops.classify_regex(p, spark.createDataFrame([], ACCOUNTS), rules, AS_OF)
    tags = tags.selectExpr("status_id", "tag", "category", "timestamp_ntz'2025-03-01 06:00:00' as classified_at",
                           "regex")
    assert [tuple(r) for r in ops.offsets_from_matches(tags, rules).collect()] == [(4, "cdu")]
    assert [tuple(r) for r in ops.offsets_from_scan(p, rules, marks, AS_OF).collect()] == [(9, "cdu")]
    empty = p.filter("id < 0")
    old = spark.createDataFrame([(3, "cdu"), (5, "retired")], "status_id bigint, regex string")
    assert [tuple(r) for r in ops.offsets_from_scan(empty, rules, old, AS_OF).collect()] == [(3, "cdu")]


def test_dedup_keeps_newest_and_all_null_regex_rows(spark):
    rows = [(1, "T", "C", "2025-01-01 00:00:00", "rx"), (1, "T", "C", "2025-01-02 00:00:00", "rx"),
            (2, "T", "C", "2025-01-01 00:00:00", None), (2, "T", "C", "2025-01-01 00:00:00", None)]
    tags = spark.createDataFrame(rows, TAGS.replace("timestamp_ntz", "string")).selectExpr(
        "status_id", "tag", "category", "cast(classified_at as timestamp_ntz) as classified_at", "regex")
    out = sorted((r["status_id"], str(r["classified_at"]), r["regex"]) for r in ops.tag_dedup(tags).collect())
    assert out == [(1, "2025-01-02 00:00:00", "rx"), (2, "2025-01-01 00:00:00", None),
                   (2, "2025-01-01 00:00:00", None)]


def test_tag_refresh_reaches_a_fixed_point(spark, sf0001, tmp_dir):
    """Marks set from matches can fall below stored scan marks, so the second
    run may re-tag late posts between the two; from then on runs change nothing."""
    from feedlens.sources.tables import Tables
    t = Tables(spark, sf0001)
    tags, marks = t.post_tags, t.tag_marks
    for run in range(3):
        new_tags = ops.classify_incremental(t.posts, t.accounts, t.tag_rules, tags, marks, AS_OF)
        new_tags.write.parquet(f"{tmp_dir}/tags{run}")
        new_tags = spark.read.parquet(f"{tmp_dir}/tags{run}")
        ops.offsets_from_matches(new_tags, t.tag_rules).write.parquet(f"{tmp_dir}/marks{run}")
        new_marks = spark.read.parquet(f"{tmp_dir}/marks{run}")
        if run == 2:
            assert sqlcheck.same_rows(sqlcheck.spark_rows(new_tags), sqlcheck.spark_rows(tags))
            assert sqlcheck.same_rows(sqlcheck.spark_rows(new_marks), sqlcheck.spark_rows(marks))
        tags, marks = new_tags, new_marks
