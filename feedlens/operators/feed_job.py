"""The ingest job: one feed batch into the six stored tables.

The batch is parsed and given its verdicts once and that typed copy is written first;
every table below is derived from the written copy, so JSON is parsed once
and a lost executor recomputes from Parquet, not from the whole lineage.

Writes go to an :class:`AppendStore` under the batch id. A retry of the same
batch id overwrites its own folders and compares only against earlier
batches, so it never finds its own rows and drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.ingest import (hashtags_of, with_verdict, mentions_of, new_authors, new_statuses,
                                       raw_rows, status_columns, urls_of, within_ranges)
from feedlens.schemas import ACCOUNTS_DDL, POSTS_DDL
from feedlens.session import run_jobs
from feedlens.sources.feed import parse_feed
from feedlens.sources.store import AppendStore

def stored_with_appends(base: DataFrame, store: AppendStore, name: str, ddl: str,
                        before: int) -> DataFrame:
    """A stored table as of a batch: the base rows plus earlier appended batches."""
    cols = [c.strip().split(" ", 1)[0] for c in ddl.split(",")]
    return base.select(*cols).unionByName(store.read(name, ddl, before=before).select(*cols))


def validate_batch(feed_lines: DataFrame, store: AppendStore, batch_id: int) -> dict[str, str]:
    """Give every line of a batch its verdict and quarantine the rejected lines.

    Writes ``verdicts`` (arrival_seq, id, valid, reason) for every line and
    ``rejects`` (the same plus the original line) for the rejected ones; bad
    lines never stop the batch.
    """
    verdicts = with_verdict(parse_feed(feed_lines)).select(
        "arrival_seq",
        F.when(F.col("reason").isNull() | (F.col("reason") == "missing_field"), F.col("msg.id")).alias("id"),
        F.col("reason").isNull().alias("valid"), "reason", "line")
    store.append("_verdicts", verdicts, batch_id)
    staged = store.read_batch("_verdicts", batch_id)
    written = run_jobs({
        "verdicts": lambda: store.append("verdicts", staged.drop("line"), batch_id),
        "rejects": lambda: store.append("rejects", staged.filter(~F.col("valid")), batch_id),
    })
    store.empty("_verdicts", batch_id)
    return written


def ingest_batch(feed_lines: DataFrame, posts: DataFrame, accounts: DataFrame,
                 store: AppendStore, batch_id: int) -> dict[str, str]:
    """Shred one batch of feed lines; returns the written folder per table.

    ``posts`` and ``accounts`` are the tables as stored before the store's
    appends; batches of ``store`` earlier than ``batch_id`` count as stored.
    """
    store.append(
        "_parsed",
        with_verdict(parse_feed(feed_lines)).select("arrival_seq", "received_at", "line", "msg", "reason"),
        batch_id)
    staged = store.read_batch("_parsed", batch_id)

    rejects = staged.filter(F.col("reason").isNotNull()).select(
        "arrival_seq",
        F.when(F.col("reason") == "missing_field", F.col("msg.id")).alias("id"),
        F.lit(False).alias("valid"), "reason", "line")
    valid = staged.filter(F.col("reason").isNull())
    known_posts = within_ranges(stored_with_appends(posts, store, "posts", POSTS_DDL, batch_id), "id",
                                valid.select(F.col("msg.id").alias("_key")))
    known_accounts = within_ranges(stored_with_appends(accounts, store, "accounts", ACCOUNTS_DDL, batch_id), "id",
                                   valid.select(F.col("msg.user.id").alias("_key")))
    written = run_jobs({
        "rejects": lambda: store.append("rejects", rejects, batch_id),
        "raw": lambda: store.append("raw", raw_rows(staged), batch_id),
        "_accepted": lambda: store.append(
            "_accepted", new_statuses(valid, known_posts).select("arrival_seq", "msg"), batch_id),
        "accounts": lambda: store.append("accounts", new_authors(valid, known_accounts), batch_id),
    })
    accepted = store.read_batch("_accepted", batch_id)
    written.update(run_jobs({
        "posts": lambda: store.append("posts", accepted.select(*status_columns()), batch_id),
        "urls": lambda: store.append("urls", urls_of(accepted), batch_id),
        "hashtags": lambda: store.append("hashtags", hashtags_of(accepted), batch_id),
        "mentions": lambda: store.append("mentions", mentions_of(accepted), batch_id),
    }))
    del written["_accepted"]
    for name in ("_parsed", "_accepted"):
        store.empty(name, batch_id)
    return written

