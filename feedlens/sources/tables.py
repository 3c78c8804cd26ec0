"""Reading the stored tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Readers return lazy DataFrames, so Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "posts", "accounts", "post_hashtags", "post_mentions", "feed_lines", "list_members",
    "post_tags", "tag_rules", "tag_marks", "place_names", "gazetteer", "sheet_rows",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).posts``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
