"""Disk space between the steps of a long job, and the size of its tasks."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A task sends about so many bytes of text to its worker, which the buffers between them can hold.
TASK_TEXT = 1 << 23


def small_tasks(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` dealt to tasks of about ``TASK_TEXT`` bytes of text, however its files are cut.

    A worker that writes many megabytes while as many still wait for it can stall for good.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return docs.repartition(size // TASK_TEXT + 1)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are written.

    It deletes them once the driver's garbage collector finds their plans unused, which may otherwise be
    half an hour later. Steps still in use keep theirs.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
