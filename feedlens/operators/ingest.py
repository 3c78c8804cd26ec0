"""Shredding the feed into stored tables.

Every delivery gets a verdict (valid, or rejected with a reason) and its payload
kept in ``raw``. Of the valid statuses, only ids not yet stored are
appended, from their first delivery; their authors enter ``accounts`` when
the account id is new, and their hashtags, mentions and links are exploded
into the entity tables. A replay of a stored status therefore adds a raw row
and nothing else, so entity counts never inflate.

"First" and "latest" are decided by ``arrival_seq``, the position of a
delivery in the feed. Per-key choices use ``min_by``/``max_by`` aggregates,
which combine on the map side, so a status replayed many times or an
author writing a third of the feed never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.timefmt import wire_timestamp
from feedlens.schemas import ACCOUNTS_COLUMNS, ACCOUNTS_DDL
from feedlens.sources.feed import has_id, parse_feed, reject_reason


# ---------------------------------------------------------------- columns

def status_columns(m: str = "msg") -> list[Column]:
    """The 25 stored status columns of a parsed message, null-safe."""
    coords = F.col(f"{m}.geo.coordinates")
    two_numbers = F.size(coords) >= 2
    return [
        F.col(f"{m}.id").alias("id"),
        F.col(f"{m}.id_str").alias("id_str"),
        wire_timestamp(F.col(f"{m}.created_at")).alias("created_at"),
        F.col(f"{m}.text").alias("text"),
        F.col(f"{m}.source").alias("source"),
        F.col(f"{m}.truncated").alias("truncated"),
        F.col(f"{m}.in_reply_to_status_id").alias("in_reply_to_status_id"),
        F.col(f"{m}.in_reply_to_status_id_str").alias("in_reply_to_status_id_str"),
        F.col(f"{m}.in_reply_to_user_id").alias("in_reply_to_user_id"),
        F.col(f"{m}.in_reply_to_user_id_str").alias("in_reply_to_user_id_str"),
        F.col(f"{m}.in_reply_to_screen_name").alias("in_reply_to_screen_name"),
        F.col(f"{m}.user.id").alias("user_id"),
        F.col(f"{m}.retweet_count").alias("retweet_count"),
        F.col(f"{m}.favorite_count").alias("favorite_count"),
        F.col(f"{m}.favorited").alias("favorited"),
        F.col(f"{m}.retweeted").alias("retweeted"),
        F.col(f"{m}.possibly_sensitive").alias("possibly_sensitive"),
        F.col(f"{m}.filter_level").alias("filter_level"),
        F.col(f"{m}.lang").alias("lang"),
        F.when(two_numbers, F.get(coords, 0)).alias("geo_latitude"),
        F.when(two_numbers, F.get(coords, 1)).alias("geo_longitude"),
        F.col(f"{m}.place.full_name").alias("place_full_name"),
        F.col(f"{m}.place.country").alias("place_country"),
        F.col(f"{m}.place.id").alias("place_id"),
        F.col(f"{m}.retweeted_status.id").alias("retweeted_status_id"),
    ]


def account_columns(u: str = "msg.user") -> list[Column]:
    """The 35 stored account columns of a message's author object."""
    cols = []
    for name in ACCOUNTS_COLUMNS:
        c = F.col(f"{u}.{name}")
        if name == "created_at":
            c = wire_timestamp(c)
        cols.append(c.alias(name))
    return cols


# ---------------------------------------------------------------- scans

def status_json_scan(feed_lines: DataFrame) -> DataFrame:
    """Typed view of every line that is a JSON object with an integer id."""
    m = "msg"
    return (parse_feed(feed_lines).filter(has_id())
            .select("arrival_seq", "received_at",
                    F.col(f"{m}.id").alias("id"),
                    wire_timestamp(F.col(f"{m}.created_at")).alias("created_at"),
                    F.col(f"{m}.text").alias("text"),
                    F.col(f"{m}.user.id").alias("user_id"),
                    wire_timestamp(F.col(f"{m}.user.created_at")).alias("user_created_at"),
                    F.col(f"{m}.retweeted_status.id").alias("retweeted_status_id"),
                    F.coalesce(F.size(f"{m}.entities.hashtags"), F.lit(0)).cast("int").alias("hashtag_count"),
                    F.coalesce(F.size(f"{m}.entities.user_mentions"), F.lit(0)).cast("int").alias("mention_count"),
                    F.coalesce(F.size(f"{m}.entities.urls"), F.lit(0)).cast("int").alias("url_count"),
                    "line"))


def with_verdict(parsed: DataFrame) -> DataFrame:
    """Add ``reason`` (null when valid) to parsed lines."""
    return parsed.withColumn("reason", reject_reason())


def status_validate(feed_lines: DataFrame) -> DataFrame:
    """One verdict per line: valid, or the first failing test."""
    j = with_verdict(parse_feed(feed_lines))
    return j.select("arrival_seq",
                    F.when(F.col("reason").isNull() | (F.col("reason") == "missing_field"),
                           F.col("msg.id")).alias("id"),
                    F.col("reason").isNull().alias("valid"),
                    "reason")


def valid_lines(feed_lines: DataFrame) -> DataFrame:
    """Feed lines that are complete statuses, parsed (``msg``), every delivery."""
    return with_verdict(parse_feed(feed_lines)).filter(F.col("reason").isNull())


def raw_rows(parsed: DataFrame) -> DataFrame:
    """Every delivery with an integer id, as (arrival_seq, id, original line)."""
    return parsed.filter(has_id()).select("arrival_seq", F.col("msg.id").alias("id"),
                                          F.col("line").alias("json"))


def raw_store(feed_lines: DataFrame) -> DataFrame:
    return raw_rows(parse_feed(feed_lines))


def status_flatten(feed_lines: DataFrame) -> DataFrame:
    """Every valid delivery as ``arrival_seq`` plus the 25 status columns."""
    valid = with_verdict(parse_feed(feed_lines)).filter(F.col("reason").isNull())
    return valid.select("arrival_seq", *status_columns())


# ---------------------------------------------------------------- first / latest

def first_deliveries(valid: DataFrame) -> DataFrame:
    """One row per status id: its delivery with the smallest arrival_seq."""
    keep = [c for c in ("arrival_seq", "received_at", "line", "msg") if c in valid.columns]
    first = (valid.groupBy(F.col("msg.id").alias("_id"))
             .agg(F.min_by(F.struct(*keep), F.col("arrival_seq")).alias("d")))
    return first.select("d.*")


def within_ranges(stored: DataFrame, column: str, keys: DataFrame, most: int = 32) -> DataFrame:
    """The rows of ``stored`` whose id lies in one of the stretches that hold the ids ``keys._key``.

    Ids grow with time, and a batch has those of some hours and a few older ones. The stretches reach the scan
    as filters, so it skips the files and row groups of all other times. Counts the keys in a job of its own.
    """
    # Stretches of about 19 hours; at most 32,768 exist.
    found = keys.groupBy(F.shiftright("_key", 48)).agg(F.min("_key").alias("low"), F.max("_key").alias("high")).orderBy("low").collect()
    ranges = [(r["low"], r["high"]) for r in found if r["low"] is not None]
    if len(ranges) > most:
        gaps = sorted(range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0])[:most - 1]
        edges = [0, *sorted(gaps), len(ranges)]
        ranges = [(ranges[a][0], ranges[b - 1][1]) for a, b in zip(edges, edges[1:])]
    near = F.lit(False)
    for low, high in ranges:
        near = near | F.col(column).between(low, high)
    return stored.where(near)


def stored_among(keys: DataFrame, stored: DataFrame, stored_keys: Column) -> DataFrame:
    """``_known``: the keys of ``keys._key`` that the stored table already holds."""
    return stored.select(stored_keys.alias("_known")).join(keys.distinct(), F.col("_known") == F.col("_key"), "left_semi")


def without_stored(batch: DataFrame, key: Column, stored_keys: Column, stored: DataFrame,
                   keys: DataFrame | None = None) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is not among the stored table's keys.

    The stored keys are first reduced to those of the batch, so the last join is
    between two small sides. ``keys`` may give the batch's keys (a column ``_key``)
    more cheaply than projecting them from ``batch``.
    """
    if keys is None:
        keys = batch.select(key.alias("_key"))
    hits = stored_among(keys, stored, stored_keys)
    return batch.join(hits, key == hits["_known"], "left_anti")


def new_statuses(valid: DataFrame, stored_posts: DataFrame) -> DataFrame:
    """First deliveries of ids that are not stored yet (``msg`` kept for entities).

    Stored ids go first, so only new messages are compared with each other. The raw line is
    left out; the parsed message holds everything the stored tables need.
    """
    return first_deliveries(without_stored(valid.drop("line"), F.col("msg.id"), F.col("id"), stored_posts))


def status_append_new(stored_posts: DataFrame, feed_lines: DataFrame) -> DataFrame:
    valid = with_verdict(parse_feed(feed_lines)).filter(F.col("reason").isNull())
    return new_statuses(valid, stored_posts).select(*status_columns())


def new_authors(valid: DataFrame, stored_accounts: DataFrame) -> DataFrame:
    """Profiles of author ids not stored yet, from each author's first delivery."""
    first = (valid.groupBy(F.col("msg.user.id").alias("_uid"))
             .agg(F.min_by(F.col("msg.user"), F.col("arrival_seq")).alias("u")))
    fresh = without_stored(first, first["_uid"], F.col("id"), stored_accounts,
                           keys=valid.select(F.col("msg.user.id").alias("_key")))
    return fresh.select(*account_columns("u"))


def users_first_seen(stored_accounts: DataFrame, feed_lines: DataFrame) -> DataFrame:
    valid = with_verdict(parse_feed(feed_lines)).filter(F.col("reason").isNull())
    return new_authors(valid, stored_accounts)


# ---------------------------------------------------------------- entities

def urls_of(accepted: DataFrame) -> DataFrame:
    e = accepted.select(F.col("msg.id").alias("status_id"),
                        F.explode("msg.entities.urls").alias("e"))
    return e.select("status_id", F.col("e.url").alias("url"),
                    F.col("e.expanded_url").alias("expanded_url"),
                    F.col("e.display_url").alias("display_url"),
                    F.get("e.indices", 0).alias("index_begin"),
                    F.get("e.indices", 1).alias("index_end"))


def hashtags_of(accepted: DataFrame) -> DataFrame:
    e = accepted.select(F.col("msg.id").alias("status_id"),
                        F.explode("msg.entities.hashtags").alias("e"))
    return e.select("status_id", F.col("e.text").alias("text"),
                    F.get("e.indices", 0).alias("index_begin"),
                    F.get("e.indices", 1).alias("index_end"))


def mentions_of(accepted: DataFrame) -> DataFrame:
    e = accepted.select(F.col("msg.id").alias("status_id"),
                        F.explode("msg.entities.user_mentions").alias("e"))
    return e.select("status_id", F.col("e.screen_name").alias("screen_name"),
                    F.col("e.name").alias("name"), F.col("e.id").alias("id"),
                    F.col("e.id_str").alias("id_str"),
                    F.get("e.indices", 0).alias("index_begin"),
                    F.get("e.indices", 1).alias("index_end"))


def _accepted(stored_posts: DataFrame, feed_lines: DataFrame) -> DataFrame:
    valid = with_verdict(parse_feed(feed_lines)).filter(F.col("reason").isNull())
    return new_statuses(valid, stored_posts)


def urls_explode(stored_posts: DataFrame, feed_lines: DataFrame) -> DataFrame:
    return urls_of(_accepted(stored_posts, feed_lines))


def hashtags_explode(stored_posts: DataFrame, feed_lines: DataFrame) -> DataFrame:
    return hashtags_of(_accepted(stored_posts, feed_lines))


def mentions_explode(stored_posts: DataFrame, feed_lines: DataFrame) -> DataFrame:
    return mentions_of(_accepted(stored_posts, feed_lines))


# ---------------------------------------------------------------- documents

def doc_rows(parsed: DataFrame) -> DataFrame:
    """Each delivery with an id as a candidate document."""
    return parsed.filter(has_id()).select(
        F.col("msg.id").alias("id"), "arrival_seq", "received_at",
        F.col("msg.retweet_count").alias("retweet_count"),
        F.col("msg.favorite_count").alias("favorite_count"),
        F.col("line").alias("doc"))


def latest_documents(docs: DataFrame) -> DataFrame:
    """One document per id, the one with the largest arrival_seq."""
    latest = (docs.groupBy("id")
              .agg(F.max_by(F.struct("arrival_seq", "received_at", "retweet_count",
                                     "favorite_count", "doc"), F.col("arrival_seq")).alias("d")))
    return latest.select("id", "d.*")


def status_doc_upsert(feed_lines: DataFrame, existing_docs: DataFrame | None = None) -> DataFrame:
    """Replace whole documents by id; the latest delivery wins outright."""
    docs = doc_rows(parse_feed(feed_lines))
    if existing_docs is not None:
        docs = existing_docs.select(*docs.columns).unionByName(docs)
    return latest_documents(docs)



# ---------------------------------------------------------------- SQL statements of the same results
# DuckDB's JSON functions over feed_lines; the verdict follows the same tests in the same order.

_INT = "('BIGINT', 'UBIGINT')"
_WIRE_RE = r"^[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+]0000 [0-9]{4}$"


def _wire_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_matches(coalesce({expr}, ''), '{_WIRE_RE}') "
            f"THEN try_strptime({expr}, '%a %b %d %H:%M:%S %z %Y') END")


VERDICT_LINES_SQL = f"""
WITH j AS (
  SELECT arrival_seq, received_at, line,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS doc
  FROM feed_lines
), verdicts AS (
  SELECT *,
    CASE
      WHEN doc IS NULL
        OR coalesce(json_type(doc, '$.id'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        OR coalesce(json_type(doc, '$.retweet_count'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        OR coalesce(json_type(doc, '$.favorite_count'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        OR coalesce(json_type(doc, '$.user.id'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        THEN 'unparsable'
      WHEN coalesce(json_type(doc, '$.id'), 'NULL') IN ('NULL', 'DOUBLE') THEN 'no_id'
      WHEN json_extract_string(doc, '$.id_str') IS NULL OR json_extract_string(doc, '$.text') IS NULL
        OR json_extract_string(doc, '$.source') IS NULL OR json_extract_string(doc, '$.created_at') IS NULL
        OR coalesce(json_type(doc, '$.user'), 'NULL') = 'NULL'
        OR coalesce(json_type(doc, '$.user.id'), 'NULL') IN ('NULL', 'DOUBLE')
        OR json_extract_string(doc, '$.user.screen_name') IS NULL
        OR ({_wire_sql("json_extract_string(doc, '$.created_at')")}) IS NULL
        THEN 'missing_field'
    END AS reason,
    CASE WHEN json_type(doc, '$.id') IN {_INT} THEN json_extract(doc, '$.id')::BIGINT END AS id
  FROM j
)
"""

STATUS_VALIDATE_SQL = VERDICT_LINES_SQL + """
SELECT arrival_seq, CASE WHEN reason IS NULL OR reason = 'missing_field' THEN id END AS id,
       reason IS NULL AS valid, reason
FROM verdicts
"""

RAW_STORE_SQL = VERDICT_LINES_SQL + "SELECT arrival_seq, id, line AS json FROM verdicts WHERE id IS NOT NULL"


def _num_sql(path: str, typ: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') IN {_INT} THEN json_extract(doc, '{path}')::{typ} END"


STATUS_JSON_SCAN_SQL = VERDICT_LINES_SQL + f"""
SELECT arrival_seq, received_at, id,
       {_wire_sql("json_extract_string(doc, '$.created_at')")} AS created_at,
       json_extract_string(doc, '$.text') AS text,
       {_num_sql('$.user.id', 'BIGINT')} AS user_id,
       {_wire_sql("json_extract_string(doc, '$.user.created_at')")} AS user_created_at,
       {_num_sql('$.retweeted_status.id', 'BIGINT')} AS retweeted_status_id,
       coalesce(json_array_length(doc, '$.entities.hashtags'), 0)::INT AS hashtag_count,
       coalesce(json_array_length(doc, '$.entities.user_mentions'), 0)::INT AS mention_count,
       coalesce(json_array_length(doc, '$.entities.urls'), 0)::INT AS url_count,
       line
FROM verdicts WHERE id IS NOT NULL
"""


def _str_sql(path: str) -> str:
    return f"json_extract_string(doc, '{path}')"


def _bool_sql(path: str) -> str:
    return f"json_extract(doc, '{path}')::BOOLEAN"


_STATUS_COLUMNS_SQL = ",\n       ".join([
    "id", f"{_str_sql('$.id_str')} AS id_str",
    f"{_wire_sql(_str_sql('$.created_at'))} AS created_at",
    f"{_str_sql('$.text')} AS text", f"{_str_sql('$.source')} AS source",
    f"{_bool_sql('$.truncated')} AS truncated",
    f"{_num_sql('$.in_reply_to_status_id', 'BIGINT')} AS in_reply_to_status_id",
    f"{_str_sql('$.in_reply_to_status_id_str')} AS in_reply_to_status_id_str",
    f"{_num_sql('$.in_reply_to_user_id', 'BIGINT')} AS in_reply_to_user_id",
    f"{_str_sql('$.in_reply_to_user_id_str')} AS in_reply_to_user_id_str",
    f"{_str_sql('$.in_reply_to_screen_name')} AS in_reply_to_screen_name",
    f"{_num_sql('$.user.id', 'BIGINT')} AS user_id",
    f"{_num_sql('$.retweet_count', 'INTEGER')} AS retweet_count",
    f"{_num_sql('$.favorite_count', 'INTEGER')} AS favorite_count",
    f"{_bool_sql('$.favorited')} AS favorited", f"{_bool_sql('$.retweeted')} AS retweeted",
    f"{_bool_sql('$.possibly_sensitive')} AS possibly_sensitive",
    f"{_str_sql('$.filter_level')} AS filter_level", f"{_str_sql('$.lang')} AS lang",
    "CASE WHEN json_array_length(doc, '$.geo.coordinates') >= 2 "
    "THEN json_extract(doc, '$.geo.coordinates[0]')::DOUBLE END AS geo_latitude",
    "CASE WHEN json_array_length(doc, '$.geo.coordinates') >= 2 "
    "THEN json_extract(doc, '$.geo.coordinates[1]')::DOUBLE END AS geo_longitude",
    f"{_str_sql('$.place.full_name')} AS place_full_name",
    f"{_str_sql('$.place.country')} AS place_country", f"{_str_sql('$.place.id')} AS place_id",
    f"{_num_sql('$.retweeted_status.id', 'BIGINT')} AS retweeted_status_id",
])

STATUS_FLATTEN_SQL = VERDICT_LINES_SQL + f"""
SELECT arrival_seq, {_STATUS_COLUMNS_SQL}
FROM verdicts WHERE reason IS NULL
"""

_ACCEPTED = VERDICT_LINES_SQL + """
, accepted AS (
  SELECT * FROM verdicts WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_seq) = 1
), fresh AS (
  SELECT * FROM accepted WHERE id NOT IN (SELECT id FROM posts)
)
"""

STATUS_APPEND_NEW_SQL = _ACCEPTED + f"SELECT {_STATUS_COLUMNS_SQL} FROM fresh"

FEED_INGEST_SQL = STATUS_APPEND_NEW_SQL

_ACCOUNT_TYPES = dict(f.strip().split(" ", 1) for f in ACCOUNTS_DDL.split(","))


def _account_column_sql(name: str, typ: str) -> str:
    path = f"$.user.{name}"
    if name == "created_at":
        return f"{_wire_sql(_str_sql(path))} AS created_at"
    if typ == "bigint":
        return f"{_num_sql(path, 'BIGINT')} AS {name}"
    if typ == "int":
        return f"{_num_sql(path, 'INTEGER')} AS {name}"
    if typ == "boolean":
        return f"{_bool_sql(path)} AS {name}"
    return f"{_str_sql(path)} AS {name}"


USERS_FIRST_SEEN_SQL = VERDICT_LINES_SQL + """
, firsts AS (
  SELECT * FROM verdicts WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY json_extract(doc, '$.user.id')::BIGINT ORDER BY arrival_seq) = 1
)
SELECT """ + ", ".join(_account_column_sql(n, t) for n, t in _ACCOUNT_TYPES.items()) + """
FROM firsts WHERE json_extract(doc, '$.user.id')::BIGINT NOT IN (SELECT id FROM accounts)
"""

URLS_EXPLODE_SQL = _ACCEPTED + """
SELECT id AS status_id, e->>'url' AS url, e->>'expanded_url' AS expanded_url,
       e->>'display_url' AS display_url, (e->'indices'->>0)::INTEGER AS index_begin,
       (e->'indices'->>1)::INTEGER AS index_end
FROM fresh, unnest(json_extract(doc, '$.entities.urls[*]')) AS u(e)
"""

HASHTAGS_EXPLODE_SQL = _ACCEPTED + """
SELECT id AS status_id, e->>'text' AS text, (e->'indices'->>0)::INTEGER AS index_begin,
       (e->'indices'->>1)::INTEGER AS index_end
FROM fresh, unnest(json_extract(doc, '$.entities.hashtags[*]')) AS u(e)
"""

MENTIONS_EXPLODE_SQL = _ACCEPTED + """
SELECT id AS status_id, e->>'screen_name' AS screen_name, e->>'name' AS name,
       (e->>'id')::BIGINT AS id, e->>'id_str' AS id_str,
       (e->'indices'->>0)::INTEGER AS index_begin, (e->'indices'->>1)::INTEGER AS index_end
FROM fresh, unnest(json_extract(doc, '$.entities.user_mentions[*]')) AS u(e)
"""

STATUS_DOC_UPSERT_SQL = VERDICT_LINES_SQL + f"""
SELECT id, arrival_seq, received_at, {_num_sql('$.retweet_count', 'INTEGER')} AS retweet_count,
       {_num_sql('$.favorite_count', 'INTEGER')} AS favorite_count, line AS doc
FROM verdicts WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_seq DESC) = 1
"""
