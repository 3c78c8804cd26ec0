"""Tagging posts with regular-expression rules, incrementally.

A rule ``(category, tag, regex)`` tags a post when its regex matches the
post text, the author's name or the author's screen name. The classifier
looks at one language over a trailing window ending at ``as_of``.

The incremental run keeps one progress mark per regex (the highest post id
it has covered): a rule only looks at posts above its mark, and a rule
without a mark covers the whole window. Ids grow with creation time, so the
lowest mark is pushed into the scan as an id floor. A run retires tags of
regexes no longer among the rules, classifies, advances the marks and
deduplicates, in that order.

All rules run in one projection over the posts (see
:mod:`feedlens.functions.regex`); matching stays in the JVM except for
``classify_normalized``, whose normalisation is the one pandas UDF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.regex import (IGNORE_CASE_FLAGS, collect_rules, compiles,
                                      rule_matches)
from feedlens.functions.text import normalize_text
from feedlens.functions.timefmt import ntz_literal, since_instant, utc_day

TAG_COLUMNS = ["status_id", "tag", "category", "classified_at", "regex"]


def window_posts(posts: DataFrame, as_of, lang: str | None = "de", days: int | None = 28) -> DataFrame:
    """Posts of one language created after ``as_of`` minus ``days`` (strict)."""
    p = posts
    if lang is not None:
        p = p.filter(F.col("lang") == lang)
    if days is not None:
        p = p.filter(F.col("created_at") > since_instant(as_of, days=days))
    return p


def _rule_hits(posts: DataFrame, accounts: DataFrame, rules, how: str, flags: str,
               prepare=None, carry=(), only=None) -> DataFrame:
    """(id, hits, *carry): rules matching a post's text or its author's names.

    Author names belong to the account, so they are matched once per account
    and the hits joined to the posts by ``user_id``; a prolific author's
    names are not matched again for every post, and only accounts that wrote
    one of the posts are matched at all. ``prepare`` maps a string column
    before matching (the normaliser for case-sensitive matching). ``only`` limits
    the posts whose text a regex is run on.
    """
    prep = prepare or (lambda c: c)
    text_hits = posts.select("id", "user_id", *carry,
                             rule_matches(rules, [prep(F.col("text"))], flags, only).alias("_t"))
    authors = posts.select(F.col("user_id").alias("_uid")).distinct()
    writers = accounts.join(authors, accounts["id"] == authors["_uid"], "left_semi")
    author_hits = writers.select(
        F.col("id").alias("_aid"),
        rule_matches(rules, [prep(F.col("name")), prep(F.col("screen_name"))], flags).alias("_a"))
    joined = text_hits.join(author_hits, text_hits["user_id"] == author_hits["_aid"], how)
    empty = F.array().cast("array<struct<category:string,tag:string,regex:string>>")
    return joined.select("id", *carry, F.array_union("_t", F.coalesce("_a", empty)).alias("hits"))


def _explode_hits(df: DataFrame, carry=()) -> DataFrame:
    return (df.select(F.col("id").alias("status_id"), F.explode("hits").alias("m"), *carry)
            .select("status_id", "m.category", "m.tag", "m.regex", *carry))


def classify_regex(posts: DataFrame, accounts: DataFrame, rules: DataFrame, as_of,
                   lang: str | None = "de", days: int | None = 28,
                   marks: dict[str, int] | None = None, carry=()) -> DataFrame:
    """(status_id, category, tag, regex) per rule matching a post, ignoring case.

    Posts without an account row are tested on their text alone. With
    ``marks``, a rule whose regex has a mark only tags posts with a higher id.
    """
    rule_list = collect_rules(rules)
    p = window_posts(posts, as_of, lang, days)
    if marks and rule_list and all(r.regex in marks for r in rule_list):
        p = p.filter(F.col("id") > F.lit(min(marks[r.regex] for r in rule_list)))
    above = {regex: F.col("id") > F.lit(mark) for regex, mark in (marks or {}).items()}
    hits = _rule_hits(p, accounts, rule_list, "left", IGNORE_CASE_FLAGS, carry=carry, only=above)
    tagged = _explode_hits(hits, carry)
    if marks:
        # Matches of an author's names are found once for all of the author's posts.
        floors = F.create_map(*[x for rx, m in sorted(marks.items()) for x in (F.lit(rx), F.lit(m))])
        floor = F.element_at(floors, F.col("regex"))
        tagged = tagged.filter(floor.isNull() | (F.col("status_id") > floor))
    return tagged


def classify_normalized(posts: DataFrame, accounts: DataFrame, rules: DataFrame, as_of,
                        lang: str | None = "de", days: int | None = 28) -> DataFrame:
    """As classify_regex on normalised text, author name and screen name, case-sensitive.

    Posts without an account row are never tagged (inner join).
    """
    rule_list = collect_rules(rules)
    hits = _rule_hits(window_posts(posts, as_of, lang, days), accounts, rule_list, "inner", "",
                      prepare=normalize_text)
    return _explode_hits(hits)


def search_rules(searches: DataFrame) -> DataFrame:
    """Compile a search catalogue (type, name, terms) into one alternation rule per search.

    Searches whose type contains 'inaktiv', or without terms, are skipped.
    Terms are lower-cased and trimmed, sorted and joined by '|'; hyphens are
    escaped and each space becomes '.*'. Other metacharacters stay live.
    """
    terms = F.transform("terms", lambda t: F.lower(F.regexp_replace(t, r"^\s+|\s+$", "")))
    body = F.array_join(F.array_sort(terms), "|")
    body = F.replace(F.replace(body, F.lit("-"), F.lit("\\-")), F.lit(" "), F.lit(".*"))
    active = searches.filter(~F.coalesce(F.col("type").contains("inaktiv"), F.lit(False))
                             & (F.coalesce(F.size("terms"), F.lit(0)) > 0)
                             & F.col("type").isNotNull() & F.col("name").isNotNull())
    return active.select(F.col("type").alias("category"), F.col("name").alias("tag"),
                         F.concat(F.lit("("), body, F.lit(")")).alias("regex"))


def classify_searches(posts: DataFrame, accounts: DataFrame, searches: DataFrame, as_of,
                      lang: str | None = "de", days: int | None = 28) -> DataFrame:
    return classify_regex(posts, accounts, search_rules(searches), as_of, lang, days)


# ---------------------------------------------------------------- tag table upkeep

def tag_retire(tags: DataFrame, rules: DataFrame) -> DataFrame:
    """Stored tags whose regex is still a rule (exact match); null regexes go too."""
    active = rules.select("regex").filter(F.col("regex").isNotNull()).distinct()
    return tags.join(active, "regex", "left_semi").select(*TAG_COLUMNS)


def tag_dedup(tags: DataFrame) -> DataFrame:
    """Newest row per (status_id, tag, category, regex); null-regex rows all kept."""
    keyed = (tags.filter(F.col("regex").isNotNull())
             .groupBy("status_id", "tag", "category", "regex")
             .agg(F.max("classified_at").alias("classified_at")))
    unkeyed = tags.filter(F.col("regex").isNull())
    return keyed.select(*TAG_COLUMNS).unionByName(unkeyed.select(*TAG_COLUMNS))


def active_regexes(rules: DataFrame) -> DataFrame:
    """Distinct regexes of the rules that compile."""
    return (rules.select("regex").filter(F.col("regex").isNotNull() & compiles(F.col("regex")))
            .distinct())


def offsets_from_matches(tags: DataFrame, rules: DataFrame) -> DataFrame:
    """Each active regex's mark: the highest status id it has tagged.

    A regex without tag rows gets no row; marks of inactive regexes are dropped.
    """
    top = tags.filter(F.col("regex").isNotNull()).groupBy("regex").agg(
        F.max("status_id").alias("status_id"))
    return top.join(active_regexes(rules), "regex", "left_semi").select("status_id", "regex")


def offsets_from_scan(posts: DataFrame, rules: DataFrame, marks: DataFrame, as_of,
                      lang: str | None = "de", days: int | None = 28) -> DataFrame:
    """Every active regex's mark set to the highest id scanned, matched or not.

    An empty scan changes nothing: the old marks of active regexes remain.
    """
    highest = window_posts(posts, as_of, lang, days).agg(F.max("id").alias("m")).first()["m"]
    active = active_regexes(rules)
    if highest is None:
        return (marks.select("status_id", "regex").distinct()
                .join(active, "regex", "left_semi").select("status_id", "regex"))
    return active.select(F.lit(highest).cast("bigint").alias("status_id"), "regex")


def current_marks(marks: DataFrame, rules: DataFrame) -> dict[str, int]:
    """Marks of the active regexes as a dict (bounded by the rule table)."""
    rows = (marks.join(active_regexes(rules), "regex", "left_semi")
            .groupBy("regex").agg(F.max("status_id").alias("m")).collect())
    return {r["regex"]: int(r["m"]) for r in rows}


def classify_incremental(posts: DataFrame, accounts: DataFrame, rules: DataFrame, tags: DataFrame,
                         marks: DataFrame, as_of, lang: str | None = "de",
                         days: int | None = 28, late: DataFrame | None = None) -> DataFrame:
    """The tag table after one run: retire, classify above the marks, deduplicate.

    ``late`` are posts stored since the last run. All rules are tried on them, as their ids can lie below a mark.
    """
    kept = tag_retire(tags, rules)
    fresh = classify_regex(posts, accounts, rules, as_of, lang, days, marks=current_marks(marks, rules))
    if late is not None:
        fresh = fresh.unionByName(classify_regex(late, accounts, rules, as_of, lang, days))
    fresh = fresh.select("status_id", "tag", "category", ntz_literal(as_of).alias("classified_at"), "regex")
    return tag_dedup(kept.unionByName(fresh))


def classify_all_daily(posts: DataFrame, accounts: DataFrame, rules: DataFrame,
                       category: str) -> DataFrame:
    """Classify every stored post afresh with one category's rules; matches per tag and day."""
    chosen = rules.filter(F.col("category") == category)
    matches = classify_regex(posts, accounts, chosen, as_of=None, lang=None, days=None,
                             carry=("created_at",))
    return (matches.groupBy("tag", utc_day(F.col("created_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("count")).orderBy("day", "tag"))


# ---------------------------------------------------------------- SQL statements of the same results
# RE2 stands in for Java's regex engine; the campaign's rules mean the same in both.

_VALID_RULES = """
SELECT DISTINCT category, tag, regex FROM tag_rules
WHERE try(regexp_matches('', regex)) IS NOT NULL
"""

_MATCH = """(regexp_matches(p.text, '(?is)' || r.regex)
       OR coalesce(regexp_matches(a.name, '(?is)' || r.regex), false)
       OR coalesce(regexp_matches(a.screen_name, '(?is)' || r.regex), false))"""

_WINDOW = "p.lang = 'de' AND p.created_at > TIMESTAMPTZ '2025-02-01 06:00:00+00'"

CLASSIFY_REGEX_SQL = f"""
SELECT DISTINCT p.id AS status_id, r.category, r.tag, r.regex
FROM posts p LEFT JOIN accounts a ON a.id = p.user_id, ({_VALID_RULES}) r
WHERE {_WINDOW} AND {_MATCH}
"""

PARTY_MENTIONS_DAILY_SQL = f"""
SELECT tag, strftime(timezone('UTC', created_at), '%Y-%m-%d') AS day, count(*) AS count FROM (
  SELECT DISTINCT p.id, p.created_at, r.tag, r.regex
  FROM posts p LEFT JOIN accounts a ON a.id = p.user_id, ({_VALID_RULES}) r
  WHERE r.category = 'Parteien' AND {_MATCH}
) m GROUP BY 1, 2 ORDER BY day, tag
"""

TAG_DEDUP_SQL = """
SELECT status_id, tag, category, max(classified_at) AS classified_at, regex
FROM post_tags WHERE regex IS NOT NULL GROUP BY status_id, tag, category, regex
UNION ALL
SELECT status_id, tag, category, classified_at, regex FROM post_tags WHERE regex IS NULL
"""

TAG_RETIRE_SQL = """
SELECT status_id, tag, category, classified_at, regex FROM post_tags
WHERE regex IN (SELECT regex FROM tag_rules)
"""

OFFSETS_FROM_MATCHES_SQL = f"""
SELECT max(status_id) AS status_id, regex FROM post_tags
WHERE regex IN (SELECT regex FROM ({_VALID_RULES}) v)
GROUP BY regex
"""

OFFSETS_FROM_SCAN_SQL = f"""
SELECT (SELECT max(id) FROM posts p WHERE {_WINDOW}) AS status_id, regex
FROM (SELECT DISTINCT regex FROM ({_VALID_RULES}) v) r
"""

CLASSIFY_INCREMENTAL_SQL = f"""
WITH marks AS (SELECT regex, max(status_id) AS mark FROM tag_marks GROUP BY regex),
kept AS (SELECT status_id, tag, category, classified_at, regex FROM post_tags
         WHERE regex IN (SELECT regex FROM tag_rules)),
fresh AS (
  SELECT DISTINCT p.id AS status_id, r.tag, r.category,
         TIMESTAMP '2025-03-01 06:00:00' AS classified_at, r.regex
  FROM posts p LEFT JOIN accounts a ON a.id = p.user_id,
       ({_VALID_RULES}) r LEFT JOIN marks m ON m.regex = r.regex
  WHERE {_WINDOW} AND (m.mark IS NULL OR p.id > m.mark) AND {_MATCH}
),
allrows AS (SELECT * FROM kept UNION ALL SELECT * FROM fresh)
SELECT status_id, tag, category, max(classified_at) AS classified_at, regex
FROM allrows WHERE regex IS NOT NULL GROUP BY status_id, tag, category, regex
UNION ALL
SELECT * FROM allrows WHERE regex IS NULL
"""

TAG_REFRESH_SQL = f"""
SELECT max(status_id) AS status_id, regex FROM ({CLASSIFY_INCREMENTAL_SQL}) t
WHERE regex IN (SELECT regex FROM ({_VALID_RULES}) v)
GROUP BY regex
"""
