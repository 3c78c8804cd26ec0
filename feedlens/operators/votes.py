"""Live hashtag polls: poll definitions, votes, and time buckets.

The sheet defines polls in blocks: an ``event`` row opens a block and the
``track`` rows below it are the block's vote tags. A post containing
``#tag+`` casts a +1 vote and ``#tag-`` a -1 vote for that tag, ignoring
case; there is no trailing boundary, so ``#gm-team`` is a -1 vote. Both
signs can fire for one post; a needle repeated in one post counts once.

Votes are counted in buckets labelled by the nearest multiple of ``freq``
seconds over a trailing range of ``length`` seconds before ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.timefmt import instant_literal, parse_instant
from feedlens.operators.ingest import VERDICT_LINES_SQL

MAX_LENGTH = 84600
DEFAULT_LENGTH = 7200
MIN_FREQ = 10


def poll_rules(sheet: DataFrame) -> DataFrame:
    """(event, event_label, tag, tag_label, plus_needle, minus_needle) per poll tag.

    A track row belongs to the nearest event row above it; rows above the
    first event are ignored. A recurring event name keeps only its last
    block. The sheet is a small control table, read in row order.
    """
    w = Window.orderBy("row_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = sheet.select("row_no", "type", "filter", "label",
                        F.last(F.when(F.col("type") == "event", F.col("row_no")), ignorenulls=True)
                        .over(w).alias("block"))
    events = rows.filter(F.col("type") == "event").select(
        F.col("row_no").alias("block"), F.col("filter").alias("event"), F.col("label").alias("event_label"))
    surviving = (events.groupBy("event").agg(F.max("block").alias("block"))
                 .join(events.select("block", "event_label"), "block"))
    tracks = (rows.filter((F.col("type") == "track") & F.col("block").isNotNull())
              .select("block", "row_no", F.regexp_replace("filter", r"^\s+|\s+$", "").alias("tag"),
                      F.col("label").alias("tag_label"))
              .filter(F.col("tag").isNotNull() & (F.col("tag") != "")))
    joined = tracks.join(surviving, "block")
    first = joined.groupBy("event", "event_label", "tag").agg(
        F.min_by("tag_label", "row_no").alias("tag_label"))
    return first.select("event", "event_label", "tag", "tag_label",
                        F.concat(F.lit("#"), F.lower("tag"), F.lit("+")).alias("plus_needle"),
                        F.concat(F.lit("#"), F.lower("tag"), F.lit("-")).alias("minus_needle"))


def collect_poll_rules(rules: DataFrame, event: str | None = None) -> list:
    if event is not None:
        rules = rules.filter(F.col("event") == event)
    rows = rules.collect()
    return sorted(rows, key=lambda r: (r["event"], r["tag"]))


def votes_in(text: Column, rules: list) -> Column:
    """The votes of a text as an array of (event, tag, sentiment)."""
    low = F.lower(text)
    pieces = []
    for r in rules:
        for needle, sign in ((r["plus_needle"], 1), (r["minus_needle"], -1)):
            pieces.append(F.when(low.contains(needle),
                                 F.struct(F.lit(r["event"]).alias("event"), F.lit(r["tag"]).alias("tag"),
                                          F.lit(sign).alias("sentiment"))))
    if not pieces:
        return F.array().cast("array<struct<event:string,tag:string,sentiment:int>>")
    return F.array_compact(F.array(*pieces))


def unfold_votes(statuses: DataFrame) -> DataFrame:
    """One row per vote, (status_id, event, tag, sentiment, created_at), from (id, votes, created_at)."""
    out = statuses.select(F.col("id").alias("status_id"), F.explode("votes").alias("v"), "created_at")
    return out.select("status_id", "v.event", "v.tag", F.col("v.sentiment").cast("int").alias("sentiment"),
                      "created_at")


def vote_rows(statuses: DataFrame, rules: list) -> DataFrame:
    """One row per vote in statuses (id, text, created_at)."""
    return unfold_votes(statuses.select("id", votes_in(F.col("text"), rules).alias("votes"), "created_at"))


def vote_extract(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Votes of stored posts for every poll of the sheet."""
    return vote_rows(posts, collect_poll_rules(rules))


def effective_length(length: int | None) -> int:
    if not length or length <= 0:
        return DEFAULT_LENGTH
    return min(int(length), MAX_LENGTH)


def effective_freq(freq: int | None) -> int:
    if not freq or freq <= 0:
        return MIN_FREQ
    return max(int(freq), MIN_FREQ)


def bucket_of(ts, freq: int):
    """Nearest multiple of ``freq`` seconds, ties to even, as a timestamp."""
    seconds = F.unix_micros(ts) / F.lit(1_000_000.0)
    return F.timestamp_seconds(F.bround(seconds / F.lit(float(freq)), 0).cast("long") * F.lit(freq))


def _event_rules(rules: DataFrame, event: str) -> list:
    chosen = collect_poll_rules(rules, event)
    if not chosen:
        raise ValueError(f"unknown poll event {event!r}")
    return chosen


def vote_buckets(votes: DataFrame, rules: DataFrame, event: str, as_of, length: int | None = None,
                 freq: int | None = None) -> DataFrame:
    """(tag, sentiment, sample, count) of one event's votes in the trailing range."""
    _event_rules(rules, event)
    n, f = effective_length(length), effective_freq(freq)
    since = instant_literal(parse_instant(as_of)) - F.make_dt_interval(secs=F.lit(n))
    recent = votes.filter((F.col("event") == event) & (F.col("created_at") > since))
    return (recent.groupBy("tag", "sentiment", bucket_of(F.col("created_at"), f).alias("sample"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("sample").desc(), "tag", "sentiment"))


def vote_snapshot(votes: DataFrame, rules: DataFrame, event: str, as_of, length: int | None = None,
                  freq: int | None = None) -> DataFrame:
    """The poll's answer as one row, with a version key for caching."""
    chosen = _event_rules(rules, event)
    n, f = effective_length(length), effective_freq(freq)
    labels = votes.sparkSession.createDataFrame(
        [(r["tag"], r["tag_label"]) for r in chosen], "tag string, tag_label string")
    buckets = vote_buckets(votes, rules, event, as_of, n, f).join(F.broadcast(labels), "tag", "left")
    entries = F.struct("sample", "tag", "sentiment", "tag_label", "count")
    agg = buckets.agg(F.sort_array(F.collect_list(entries)).alias("_s"),
                      F.max("sample").alias("_latest"))
    series = F.transform("_s", lambda e: F.struct(e["tag"].alias("tag"), e["tag_label"].alias("tag_label"),
                                                  e["sentiment"].alias("sentiment"),
                                                  e["sample"].alias("sample"), e["count"].alias("count")))
    latest = F.unix_millis("_latest")
    return agg.select(F.lit(event).alias("event"), F.lit(chosen[0]["event_label"]).alias("event_label"),
                      F.lit(n).cast("int").alias("length"), F.lit(f).cast("int").alias("freq"),
                      series.alias("series"), latest.alias("latest"),
                      F.concat_ws("-", F.lit(event), F.lit(str(n)), F.lit(str(f)),
                                  F.coalesce(latest.cast("string"), F.lit("null"))).alias("version"))



_POLL_RULES_CTE = """
WITH s AS (
  SELECT *, max(CASE WHEN type = 'event' THEN row_no END)
              OVER (ORDER BY row_no ROWS UNBOUNDED PRECEDING) AS block
  FROM sheet_rows
), ev AS (
  SELECT row_no AS block, filter AS event, label AS event_label FROM sheet_rows WHERE type = 'event'
), surv AS (
  SELECT event, max(block) AS block FROM ev GROUP BY event
), tr AS (
  SELECT block, row_no, trim(filter) AS tag, label AS tag_label FROM s
  WHERE type = 'track' AND block IS NOT NULL AND trim(filter) <> ''
), pr AS (
  SELECT ev.event, ev.event_label, tr.tag, arg_min(tr.tag_label, tr.row_no) AS tag_label,
         '#' || lower(tr.tag) || '+' AS plus_needle, '#' || lower(tr.tag) || '-' AS minus_needle
  FROM tr JOIN surv ON surv.block = tr.block JOIN ev ON ev.block = tr.block
  GROUP BY ev.event, ev.event_label, tr.tag
)
"""

POLL_RULES_SQL = _POLL_RULES_CTE + "SELECT * FROM pr"

VOTE_EXTRACT_SQL = _POLL_RULES_CTE + """
SELECT p.id AS status_id, pr.event, pr.tag, 1 AS sentiment, p.created_at
FROM posts p, pr WHERE contains(lower(p.text), pr.plus_needle)
UNION ALL
SELECT p.id AS status_id, pr.event, pr.tag, -1 AS sentiment, p.created_at
FROM posts p, pr WHERE contains(lower(p.text), pr.minus_needle)
"""

VOTE_BUCKETS_SQL = f"""
SELECT tag, sentiment, to_timestamp(round_even(epoch(created_at) / 600, 0) * 600) AS sample,
       count(*) AS count
FROM ({VOTE_EXTRACT_SQL}) v
WHERE event = 'triell_0216'
  AND created_at > TIMESTAMPTZ '2025-02-17 06:00:00+00' - INTERVAL 84600 SECOND
GROUP BY ALL ORDER BY sample DESC
"""

VOTE_SNAPSHOT_SQL = f"""
WITH b AS ({VOTE_BUCKETS_SQL}),
labels AS (SELECT tag, tag_label, event_label FROM ({POLL_RULES_SQL}) r WHERE event = 'triell_0216'),
s AS (SELECT b.*, l.tag_label FROM b LEFT JOIN labels l ON l.tag = b.tag)
SELECT 'triell_0216' AS event, (SELECT max(event_label) FROM labels) AS event_label,
       CAST(84600 AS INTEGER) AS length, CAST(600 AS INTEGER) AS freq,
       coalesce(list(struct_pack(tag := tag, tag_label := tag_label, sentiment := sentiment,
                                 sample := sample, count := count) ORDER BY sample, tag, sentiment), []) AS series,
       epoch_ms(max(sample)) AS latest,
       'triell_0216-84600-600-' || coalesce(CAST(epoch_ms(max(sample)) AS VARCHAR), 'null') AS version
FROM s
"""

# Votes of every poll over the first delivery of each valid status line of the feed.
FEED_VOTES_SQL = VERDICT_LINES_SQL + """
, statuses AS (
  SELECT id, json_extract_string(doc, '$.text') AS text,
         try_strptime(json_extract_string(doc, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') AS created_at
  FROM verdicts WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_seq) = 1
)
""" + _POLL_RULES_CTE.replace("WITH s AS", ", s AS") + """
SELECT st.id AS status_id, pr.event, pr.tag, 1 AS sentiment, st.created_at
FROM statuses st, pr WHERE contains(lower(st.text), pr.plus_needle)
UNION ALL
SELECT st.id AS status_id, pr.event, pr.tag, -1 AS sentiment, st.created_at
FROM statuses st, pr WHERE contains(lower(st.text), pr.minus_needle)
"""
