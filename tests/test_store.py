"""The append store: retried batches, reads before a batch."""

import os

from feedlens.sources.store import AppendStore

DDL = "k bigint, v string"


def test_retry_replaces_a_batch(spark, tmp_dir):
    store = AppendStore(spark, os.path.join(tmp_dir, "store"))
    for b in range(4):
        store.append("t", spark.createDataFrame([(b, f"x{b}"), (b, f"y{b}")], DDL), b)
    store.append("t", spark.createDataFrame([(1, "retry")], DDL), 1)
    before = sorted(tuple(r) for r in store.read("t", DDL).collect())
    assert len(before) == 7 and (1, "retry") in before
    assert store.read("t", DDL, before=2).count() == 3
