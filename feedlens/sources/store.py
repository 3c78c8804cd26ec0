"""Append-only tables on Parquet, safe to retry.

Each table of a store is a folder ``<root>/<name>/`` with one sub-folder per
write, ``batch=<id>``. A write overwrites only its own batch folder, so a
retried batch (a re-run job or a replayed micro-batch) replaces its earlier
attempt instead of adding to it. Readers can restrict themselves to batches
before a given id, which is how a retry avoids anti-joining against its own
rows.

No table format (Delta, Iceberg) is assumed; merges are expressed as pure
functions of old and new rows and written to new folders.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch"


class AppendStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def read(self, name: str, ddl: str, before: int | None = None,
             keep_batch: bool = False) -> DataFrame:
        """All rows appended to ``name``; only batches ``< before`` if given."""
        schema = f"{ddl}, {BATCH_COLUMN} bigint"
        try:
            df = self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException:
            df = self.spark.createDataFrame([], schema)
        if before is not None:
            df = df.filter(F.col(BATCH_COLUMN) < F.lit(before))
        return df if keep_batch else df.drop(BATCH_COLUMN)

    def read_batch(self, name: str, batch_id: int) -> DataFrame:
        """The rows of one written batch, with the schema stored in its files."""
        return self.spark.read.parquet(self.batch_path(name, batch_id))

    def batch_path(self, name: str, batch_id: int) -> str:
        return os.path.join(self.path(name), f"{BATCH_COLUMN}={int(batch_id)}")

    def append(self, name: str, df: DataFrame, batch_id: int) -> str:
        """Write ``df`` as batch ``batch_id`` of ``name``, replacing an earlier try."""
        target = self.batch_path(name, batch_id)
        df.write.mode("overwrite").parquet(target)
        return target

    def empty(self, name: str, batch_id: int) -> None:
        """Give back the space of a batch that was written in this run and isn't needed any more."""
        schema = self.read_batch(name, batch_id).schema
        self.append(name, self.spark.createDataFrame([], schema), batch_id)
