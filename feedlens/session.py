"""Spark session settings and the shared work folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. A session without that setting (a
laptop or a test run) gets a fresh local folder once.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings every feedlens job relies on: UTC days, adaptive execution with
# skew splitting, and Arrow for the one vectorised UDF.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Settings for a large cluster (hundreds of executors, tables of many TB).
# Batch shuffles start 8192 wide and AQE coalesces them to about 256 MB per
# partition; streams, which take their state partition count from
# spark.sql.shuffle.partitions at first start and keep it, use 1024. Scans
# read 256 MB splits; a partition five times the median (and over 512 MB)
# counts as skewed and is split; stream state lives in RocksDB so the
# seen-id state of the vote log does not sit on the JVM heap.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "1024",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "feedlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  cluster: bool = False) -> SparkSession:
    """A session with the job settings; ``cluster`` adds :data:`CLUSTER_CONF`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    if cluster:
        conf.update(CLUSTER_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    ship_package(spark)
    return spark


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers (as ``--py-files`` would).

    Needed by the pandas UDF; done once per Spark context.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect: code is shipped with the client's artifacts instead.
        return
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="feedlens-code-"), "feedlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the session settings the jobs depend on (UTC above all)."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Read from ``spark.checkpoint.dir``; only when it is unset is a fresh
    local folder created and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedlens-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def run_jobs(jobs: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark jobs (such as writes of separate tables) concurrently.

    Each callable is submitted from its own driver thread, so the scheduler
    can fill idle cores with tasks of the other jobs. Results by key; the
    first failure is raised.
    """
    if len(jobs) <= 1:
        return {k: f() for k, f in jobs.items()}
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {k: pool.submit(f) for k, f in jobs.items()}
        return {k: fut.result() for k, fut in futures.items()}
