"""Writing results out: report files with manifests, the raw archive and
per-hashtag dumps.

Reports are aggregates (days x tags at most), so each is written as one
file-part inside a folder named like the file (``parteien.csv/``), in the
report's own row order. The raw archive moves exact, id-ordered batches of
raw payloads into folders named by each batch's lowest id.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.ingest import RAW_STORE_SQL
from feedlens.schemas import ACCOUNTS_COLUMNS, POSTS_COLUMNS
from feedlens.session import checkpoint_root, run_jobs


@dataclass(frozen=True)
class Report:
    filename: str
    fmt: str            # 'csv' or 'json'
    build: Callable[[], DataFrame]
    title: str | None = None
    description: str | None = None


def write_report(df: DataFrame, path: str, fmt: str) -> None:
    """One report as a single ordered part; CSV with a header, JSON lines with nulls kept."""
    single = df.coalesce(1)
    if fmt == "csv":
        single.write.mode("overwrite").option("header", True).csv(path)
    elif fmt == "json":
        single.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    else:
        raise ValueError(f"unknown report format {fmt!r}")


def export_reports(spark: SparkSession, reports: list[Report], out_dir: str,
                   with_titles: bool = False) -> DataFrame:
    """Write every report under ``out_dir``; returns the manifest of files."""
    def one(r: Report):
        written = Observation()
        write_report(r.build().observe(written, F.count(F.lit(1)).alias("rows")), os.path.join(out_dir, r.filename), r.fmt)
        return (r.filename, r.fmt, r.title, r.description, written.get["rows"])

    done = run_jobs({r.filename: (lambda r=r: one(r)) for r in reports})
    rows = [done[r.filename] for r in reports]
    manifest = spark.createDataFrame(
        rows, "filename string, format string, title string, description string, rows bigint")
    manifest.coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "_manifest.json"))
    if with_titles:
        return manifest.select("filename", "title", "description", "rows")
    return manifest.select("filename", "format", "rows")


# ---------------------------------------------------------------- raw archive

def number_in_order(spark: SparkSession, df: DataFrame, order: list[str], partitions: int) -> DataFrame:
    """Add ``idx``: the 0-based position of each row in ``order``, computed in parallel.

    Rows are range-partitioned and sorted within partitions, checkpointed so
    the partitioning is fixed, counted per partition, and each row gets its
    partition's offset plus its position inside the partition. No step puts
    all rows in one task.
    """
    checkpoint_root(spark)
    ranged = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    fixed = ranged.checkpoint(eager=True)
    counts = {r["p"]: r["n"] for r in
              fixed.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for p in range(fixed.rdd.getNumPartitions()):
        offsets.append(running)
        running += counts.get(p, 0)
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), pid + 1)
    return fixed.withColumn("idx", offset + local)


def raw_archive(spark: SparkSession, raw: DataFrame, out_dir: str, batch_size: int = 10000,
                partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Archive full batches of raw rows in (id, json) order.

    Writes ``out_dir/archive/min_id=<lowest id>/`` text files (one JSON line
    per row) for each full batch and ``out_dir/raw`` with the rows of the
    final partial batch. Returns (archived rows with min_id, remaining rows), both
    as read back from there.
    """
    n_parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = raw.select("arrival_seq", "id", "json")
    numbered = number_in_order(spark, rows, ["id", "json"], n_parts)
    total = numbered.count()
    full = total // batch_size
    numbered = numbered.withColumn("batch", F.floor(F.col("idx") / F.lit(batch_size)))
    archived = numbered.filter(F.col("batch") < F.lit(full))
    firsts = archived.filter(F.col("idx") % F.lit(batch_size) == 0).select(
        "batch", F.col("id").alias("min_id"))
    # A task gets whole batches, which are of a fixed size, and writes each in order.
    archived = (archived.repartition("batch").join(firsts, "batch").select("min_id", "id", "json", "arrival_seq")
                .sortWithinPartitions("min_id", "id", "json"))
    remaining = numbered.filter(F.col("batch") >= F.lit(full)).select("arrival_seq", "id", "json")
    archived.select("min_id", "json").write.mode("overwrite").partitionBy("min_id").text(
        os.path.join(out_dir, "archive"))
    remaining.write.mode("overwrite").parquet(os.path.join(out_dir, "raw"))
    remaining = spark.read.schema("arrival_seq bigint, id bigint, json string").parquet(os.path.join(out_dir, "raw"))
    if not full:
        return spark.createDataFrame([], "min_id bigint, id bigint, json string"), remaining
    files = spark.read.schema("value string, min_id bigint").text(os.path.join(out_dir, "archive"))
    return files.select("min_id", F.from_json("value", "id bigint")["id"].alias("id"), F.col("value").alias("json")), remaining


# ---------------------------------------------------------------- hashtag dump

def hashtag_rows(hashtags: DataFrame, posts: DataFrame, accounts: DataFrame, pattern: str) -> DataFrame:
    """Statuses with a hashtag matching ``pattern`` (ILIKE on the whole text),
    with all status columns prefixed ``status_`` and author columns ``user_``."""
    h = hashtags.filter(F.col("text").ilike(pattern)).select(F.col("status_id").alias("_sid"))
    p = posts.select(*[F.col(c).alias(f"status_{c}") for c in POSTS_COLUMNS])
    a = accounts.select(*[F.col(c).alias(f"user_{c}") for c in ACCOUNTS_COLUMNS])
    joined = (h.join(p, h["_sid"] == p["status_id"])
              .join(a, F.col("status_user_id") == F.col("user_id")))
    cols = [f"status_{c}" for c in POSTS_COLUMNS] + [f"user_{c}" for c in ACCOUNTS_COLUMNS]
    return joined.select(*cols).orderBy("status_id")


def hashtag_export(hashtags: DataFrame, posts: DataFrame, accounts: DataFrame, pattern: str,
                   path: str) -> DataFrame:
    """Write the matching statuses as JSON lines, null fields kept, by status id; returns them as read back."""
    rows = hashtag_rows(hashtags, posts, accounts, pattern)
    rows.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return posts.sparkSession.read.schema(rows.schema).json(path).orderBy("status_id")


HASHTAG_EXPORT_SQL = (
    "SELECT " + ", ".join([f"p.{c} AS status_{c}" for c in POSTS_COLUMNS]
                          + [f"a.{c} AS user_{c}" for c in ACCOUNTS_COLUMNS])
    + " FROM post_hashtags h JOIN posts p ON p.id = h.status_id JOIN accounts a ON a.id = p.user_id"
    + " WHERE h.text ILIKE 'wahlkampf' ORDER BY status_id"
)


def raw_archive_sql(batch_size: int = 10000) -> str:
    """The archived rows of :func:`raw_archive` as one DuckDB statement."""
    return f"""
WITH raw AS ({RAW_STORE_SQL}),
numbered AS (SELECT id, json, row_number() OVER (ORDER BY id, json) - 1 AS idx FROM raw),
batched AS (SELECT *, idx // {batch_size} AS batch FROM numbered
            WHERE idx // {batch_size} < (SELECT count(*) // {batch_size} FROM raw))
SELECT min(id) OVER (PARTITION BY batch) AS min_id, id, json FROM batched
"""


RAW_ARCHIVE_SQL = raw_archive_sql()


# ---------------------------------------------------------------- reports defined in SQL

REPORT_CONFIG_DDL = "filename string, format string, query string, title string, description string"


def read_report_config(spark: SparkSession, path: str) -> list[dict]:
    """Report definitions (filename, format, query, title, description) from JSON lines."""
    rows = spark.read.schema(REPORT_CONFIG_DDL).json(path).collect()
    return [r.asDict() for r in rows]


def export_sql_reports(spark: SparkSession, tables: dict[str, DataFrame], config: list[dict],
                       out_dir: str, defaults: dict | None = None) -> DataFrame:
    """Run saved SQL reports over the tables (as temporary views) and write each one.

    ``defaults`` fills missing fields of every definition (format, title, ...).
    Returns the manifest (filename, format, title, description, rows).
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    reports = []
    for entry in config:
        d = {**(defaults or {}), **{k: v for k, v in entry.items() if v is not None}}
        reports.append(Report(d["filename"], d.get("format", "csv"), lambda q=d["query"]: spark.sql(q),
                              d.get("title"), d.get("description")))
    out = export_reports(spark, reports, out_dir, with_titles=True)
    formats = {r.filename: r.fmt for r in reports}
    mapping = F.create_map(*[x for k, v in formats.items() for x in (F.lit(k), F.lit(v))])
    return out.select("filename", F.element_at(mapping, F.col("filename")).alias("format"),
                      "title", "description", "rows")
