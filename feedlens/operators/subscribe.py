"""Selecting the feed: tracked terms, followed accounts, and the dragnet.

The sheet lists ``track`` cells (comma-separated terms) and ``follow`` cells
(``owner/slug`` list names). A status is kept when its language fits and it
matches a tracked term or involves a followed account. In dragnet mode the
follow set also takes in accounts that are frequently mentioned or posting
in the stored data, so the filter widens as data arrives.

Matching: tokens are maximal runs of Unicode letters, digits and '_',
lower-cased, from the text and from every expanded link. A term matches
when all of its own tokens occur among the status tokens, so a word also
matches its hashtag ('#bu+' yields 'bu').

Both sets are capped (398 terms, 99,998 ids), so they are small by
construction: terms become one literal array evaluated in a single
projection, and the follow set is broadcast into hash joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import term_tokens, word_tokens
from feedlens.functions.timefmt import wire_timestamp
from feedlens.operators.ingest import VERDICT_LINES_SQL, first_deliveries

MAX_TERMS = 398
MAX_FOLLOW = 99998
MAX_DRAGNET = 80000

_WS = r"^[ \t]+|[ \t]+$"


# ---------------------------------------------------------------- terms

def track_terms(sheet: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """(position, term): split, trimmed, lower-cased, first-seen, capped."""
    pieces = (sheet.filter(F.col("type") == "track")
              .select("row_no", F.posexplode(F.split(F.col("filter"), ",")).alias("pos", "piece"))
              .select("row_no", "pos", F.lower(F.regexp_replace("piece", _WS, "")).alias("term"))
              .filter(F.col("term") != ""))
    first = pieces.groupBy("term").agg(F.min(F.struct("row_no", "pos")).alias("at"))
    capped = first.orderBy("at").limit(max_terms)
    w = Window.orderBy("at")
    return capped.select(F.row_number().over(w).cast("int").alias("position"), "term")


def collect_terms(terms: DataFrame) -> list[str]:
    rows = terms.orderBy("position").collect()
    return [r["term"] for r in rows]


def status_tokens(m: str = "msg") -> Column:
    """Tokens of the text and of every expanded link of a parsed message."""
    text_tokens = F.coalesce(word_tokens(F.col(f"{m}.text")), F.array().cast("array<string>"))
    url_tokens = F.flatten(F.transform(
        F.coalesce(F.col(f"{m}.entities.urls"),
                   F.array().cast("array<struct<url:string,expanded_url:string,display_url:string,indices:array<int>>>")),
        lambda u: F.coalesce(word_tokens(u["expanded_url"]), F.array().cast("array<string>"))))
    return F.concat(text_tokens, url_tokens)


def token_lists(terms: list[str]) -> list[tuple[str, list[str]]]:
    """Each term with its own tokens (the same tokenizer as the statuses)."""
    return [(t, term_tokens(t)) for t in terms]


def matched_names(tokens: Column, named: list[tuple[str, list[str]]]) -> Column:
    """Sorted distinct names, of pairs (name, tokens), whose tokens all occur in ``tokens``.

    A status is first reduced to its tokens that any name has, in one pass; so the
    names are compared with the few that are left.
    """
    if not named:
        return F.array().cast("array<string>")

    def strings(values: list[str]) -> Column:
        return F.array(*[F.lit(x) for x in values]).cast("array<string>")

    table = F.array(*[F.struct(F.lit(name).alias("name"), strings(toks).alias("toks")) for name, toks in named])

    def names(known: Column) -> Column:
        hits = F.filter(table, lambda e: F.forall(e["toks"], lambda x: F.array_contains(known, x)))
        return F.array_sort(F.array_distinct(F.transform(hits, lambda e: e["name"])))

    known = F.array_intersect(tokens, strings(sorted({x for _, toks in named for x in toks})))
    return F.transform(F.array(known), names)[0]


def matched_terms(tokens: Column, terms: list[str]) -> Column:
    """Sorted distinct terms whose tokens all occur in ``tokens``."""
    return matched_names(tokens, token_lists(terms))


def track_filter(valid: DataFrame, terms: list[str]) -> DataFrame:
    """(arrival_seq, id, matched_terms) for parsed valid lines matching a term."""
    out = valid.withColumn("_toks", status_tokens()).select(
        "arrival_seq", F.col("msg.id").alias("id"), matched_terms(F.col("_toks"), terms).alias("matched_terms"))
    return out.filter(F.size("matched_terms") > 0)


# ---------------------------------------------------------------- follows

def follow_ids(sheet: DataFrame, lists: DataFrame, max_ids: int = MAX_FOLLOW) -> DataFrame:
    """(user_id, first_row): members of the sheet's follow lists, in sheet order, capped."""
    cells = (sheet.filter((F.col("type") == "follow") & F.col("filter").contains("/"))
             .select("row_no",
                     F.regexp_replace(F.substring_index("filter", "/", 1), r"^\s+|\s+$", "").alias("owner"),
                     F.regexp_replace(F.expr("substr(filter, instr(filter, '/') + 1)"),
                                      r"^\s+|\s+$", "").alias("slug")))
    members = lists.select("user_id", "list_user", "list_name")
    named = cells.join(members, (cells["owner"] == members["list_user"])
                       & (cells["slug"] == members["list_name"]))
    first = named.groupBy("user_id").agg(F.min("row_no").cast("int").alias("first_row"))
    return first.orderBy("first_row", "user_id").limit(max_ids)


def follow_flags(valid: DataFrame, followed: DataFrame) -> DataFrame:
    """Parsed valid lines with by_author, by_retweet and by_reply flags.

    ``followed`` is a capped id set (user_id), broadcast into three hash joins.
    """
    ids = F.broadcast(followed.select(F.col("user_id").alias("_fid")).distinct())
    out = valid
    for flag, col in (("by_author", "msg.user.id"), ("by_retweet", "msg.retweeted_status.user.id"),
                      ("by_reply", "msg.in_reply_to_user_id")):
        side = ids.select(F.col("_fid").alias(f"_{flag}"))
        out = (out.join(side, F.col(col) == F.col(f"_{flag}"), "left")
               .withColumn(flag, F.col(f"_{flag}").isNotNull()).drop(f"_{flag}"))
    return out


def follow_filter(valid: DataFrame, followed: DataFrame) -> DataFrame:
    f = follow_flags(valid, followed)
    return (f.filter(F.col("by_author") | F.col("by_retweet") | F.col("by_reply"))
            .select("arrival_seq", F.col("msg.id").alias("id"), "by_author", "by_retweet", "by_reply"))


def subscription_flags(valid: DataFrame, terms: list[str], followed: DataFrame,
                       lang: str | None = "de") -> DataFrame:
    """Lines with by_track and by_follow; only lines of the language (empty: any)."""
    v = valid if not lang else valid.filter(F.col("msg.lang") == lang)
    flagged = follow_flags(v, followed)
    return (flagged.withColumn("_toks", status_tokens())
            .withColumn("by_track", F.size(matched_terms(F.col("_toks"), terms)) > 0).drop("_toks")
            .withColumn("by_follow", F.col("by_author") | F.col("by_retweet") | F.col("by_reply")))


def subscription_filter(valid: DataFrame, terms: list[str], followed: DataFrame,
                        lang: str | None = "de") -> DataFrame:
    """Each kept line once: language fits and a term or a followed account matches."""
    f = subscription_flags(valid, terms, followed, lang)
    return (f.filter(F.col("by_track") | F.col("by_follow"))
            .select("arrival_seq", F.col("msg.id").alias("id"), "by_track", "by_follow"))


def dragnet_follow_set(base: DataFrame, candidates: DataFrame, max_ids: int = MAX_FOLLOW) -> DataFrame:
    """The follow set in dragnet mode: ``base`` ids (follow_ids, in first_row
    order) first, then the ids of ``candidates`` (name, id) in id order, each id
    once, capped at ``max_ids``."""
    b = base.select("user_id", F.lit(0).alias("_part"), F.col("first_row").cast("long").alias("_o1"),
                    F.col("user_id").alias("_o2"))
    e = (candidates.filter(F.col("id").isNotNull())
         .select(F.col("id").alias("user_id"), F.lit(1).alias("_part"),
                 F.col("id").alias("_o1"), F.lit(0).cast("long").alias("_o2")))
    first = b.unionByName(e).groupBy("user_id").agg(F.min(F.struct("_part", "_o1", "_o2")).alias("o"))
    return first.orderBy("o").limit(max_ids).select("user_id")


# ---------------------------------------------------------------- backfill

def search_terms(searches: DataFrame) -> DataFrame:
    """(name, term) of the active searches: type without 'inaktiv', at least one term."""
    active = searches.filter(~F.coalesce(F.col("type").contains("inaktiv"), F.lit(False))
                             & (F.coalesce(F.size("terms"), F.lit(0)) > 0)
                             & F.col("name").isNotNull())
    return active.select("name", F.explode("terms").alias("term"))


def search_backfill(valid: DataFrame, searches: DataFrame, min_id: int, lang: str = "de") -> DataFrame:
    """First delivery of each archived status matching an active search, back to ``min_id``.

    Returns (id, created_at, searches, line fields) with ``searches`` the
    sorted distinct names of the matching searches.
    """
    pairs = search_terms(searches).collect()
    first = first_deliveries(valid.filter((F.col("msg.id") >= F.lit(min_id))
                                          & (F.col("msg.lang") == lang)))
    first = first.withColumn("_toks", status_tokens())
    hit = matched_names(F.col("_toks"), [(r["name"], term_tokens(r["term"])) for r in pairs])
    out = first.select(F.col("msg.id").alias("id"),
                       wire_timestamp(F.col("msg.created_at")).alias("created_at"),
                       hit.alias("searches"), "arrival_seq", "received_at", "line", "msg")
    return out.filter(F.size("searches") > 0)


# ---------------------------------------------------------------- SQL statements of the same results

TRACK_TERMS_SQL = """
WITH cells AS (
  SELECT row_no, string_split(filter, ',') AS parts FROM sheet_rows
  WHERE type = 'track' AND filter IS NOT NULL
), pieces AS (
  SELECT row_no, unnest(range(1, len(parts) + 1)) AS pos, unnest(parts) AS piece FROM cells
), terms AS (
  SELECT lower(regexp_replace(piece, '^[ \\t]+|[ \\t]+$', '', 'g')) AS term, row_no, pos FROM pieces
), firsts AS (
  SELECT term, min(row_no * 100000 + pos) AS first_at FROM terms WHERE term <> '' GROUP BY term
  ORDER BY first_at LIMIT 398
)
SELECT CAST(row_number() OVER (ORDER BY first_at) AS INTEGER) AS position, term FROM firsts
"""

FOLLOW_IDS_SQL = """
WITH cells AS (
  SELECT row_no,
         regexp_replace(split_part(filter, '/', 1), '^\\s+|\\s+$', '', 'g') AS owner,
         regexp_replace(substr(filter, strpos(filter, '/') + 1), '^\\s+|\\s+$', '', 'g') AS slug
  FROM sheet_rows WHERE type = 'follow' AND strpos(filter, '/') > 0
)
SELECT l.user_id, CAST(min(c.row_no) AS INTEGER) AS first_row
FROM cells c JOIN list_members l ON l.list_user = c.owner AND l.list_name = c.slug
GROUP BY l.user_id ORDER BY first_row, user_id LIMIT 99998
"""

TOKENS_SQL = "list_transform(regexp_extract_all({x}, '[\\p{{L}}\\p{{Nd}}_]+'), lambda t: lower(t))"

_SELECTION = """
, valid AS (SELECT * FROM verdicts WHERE reason IS NULL),
terms AS (""" + TRACK_TERMS_SQL + """),
term_tokens AS (SELECT term, """ + TOKENS_SQL.format(x="term") + """ AS toks FROM terms),
status_tokens AS (
  SELECT arrival_seq, id,
         list_concat(""" + TOKENS_SQL.format(x="json_extract_string(doc, '$.text')") + """,
                     flatten(list_transform(coalesce(json_extract_string(doc, '$.entities.urls[*].expanded_url'), []),
                                            lambda u: """ + TOKENS_SQL.format(x="coalesce(u, '')") + """))) AS toks
  FROM valid
),
tracked AS (
  SELECT s.arrival_seq, s.id, list_sort(list_distinct(list(t.term))) AS matched_terms
  FROM status_tokens s, term_tokens t WHERE list_has_all(s.toks, t.toks)
  GROUP BY s.arrival_seq, s.id
),
followed AS (""" + FOLLOW_IDS_SQL + """),
roles AS (
  SELECT arrival_seq, id, json_extract_string(doc, '$.lang') AS lang,
         json_extract(doc, '$.user.id')::BIGINT IN (SELECT user_id FROM followed) AS by_author,
         coalesce(json_extract(doc, '$.retweeted_status.user.id')::BIGINT IN (SELECT user_id FROM followed), false)
           AS by_retweet,
         coalesce(json_extract(doc, '$.in_reply_to_user_id')::BIGINT IN (SELECT user_id FROM followed), false)
           AS by_reply
  FROM valid
)
"""

TRACK_FILTER_SQL = VERDICT_LINES_SQL + _SELECTION + "SELECT arrival_seq, id, matched_terms FROM tracked"

FOLLOW_FILTER_SQL = VERDICT_LINES_SQL + _SELECTION + """
SELECT arrival_seq, id, by_author, by_retweet, by_reply FROM roles
WHERE by_author OR by_retweet OR by_reply
"""

SUBSCRIPTION_FILTER_SQL = VERDICT_LINES_SQL + _SELECTION + """
SELECT r.arrival_seq, r.id, t.arrival_seq IS NOT NULL AS by_track,
       (r.by_author OR r.by_retweet OR r.by_reply) AS by_follow
FROM roles r LEFT JOIN tracked t ON t.arrival_seq = r.arrival_seq
WHERE r.lang = 'de' AND (t.arrival_seq IS NOT NULL OR r.by_author OR r.by_retweet OR r.by_reply)
"""
