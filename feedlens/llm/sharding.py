"""Shards of equal bytes by histogram sort.

Rows are put in the order of a 128-bit key: a hash of the text, then the document id. So shards are well
mixed, and equal texts lie together. Candidate boundaries are probed by counting the exact
bytes and rows below them over all partitions. Where a boundary misses its target by more
than the tolerance, the range around it is probed more finely. Rows are exchanged once,
when all boundaries are settled.
"""

from __future__ import annotations

from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.columns import with_others
from feedlens.session import new_work_dir

# Each probe looks at two more hexadecimal digits of the key.
DIGITS = 2


def _key(doc_id: str, text: Column) -> Column:
    digits = [F.lpad(F.coalesce(F.hex(x), F.lit("")), 16, "0") for x in (F.xxhash64(text), F.col(doc_id).cast("bigint"))]
    return F.concat(*digits)


def _probe(rows: DataFrame, ranges: set[str]) -> dict[str, list]:
    """For each range (a prefix of keys), its subranges in order: bytes, rows, lowest and highest key."""
    by_length: dict[int, list[str]] = {}
    for r in ranges:
        by_length.setdefault(len(r), []).append(r)
    # The ranges of one probe never overlap.
    part = F.coalesce(*(F.when(F.substring("key", 1, n).isin(found), F.substring("key", 1, n + DIGITS))
                        if n else F.substring("key", 1, DIGITS) for n, found in by_length.items()))
    counts = (rows.withColumn("part", part).where("part is not null").groupBy("part")
              .agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")))
    out: dict[str, list] = {r: [] for r in ranges}
    for row in sorted(counts.collect(), key=lambda r: r.part):
        for n in by_length:
            if row.part[:n] in out and n < len(row.part):
                out[row.part[:n]].append(row)
    return out


def _splitters(rows: DataFrame, cuts: int, fine_every: int, tolerance: float) -> list[tuple[str, int]]:
    """``cuts - 1`` keys that part all bytes evenly, each with the rows below it. Every
    ``fine_every``-th keeps the tolerance (a share of the bytes between two of these); the
    others, which only part the work, a quarter of what lies between them."""
    settled: dict[int, tuple[str, int]] = {}
    opened = {i: ("", 0, 0) for i in range(1, cuts)}  # target: its range, with the bytes and rows below that
    total = None
    while opened:
        probed = _probe(rows, {r for r, _, _ in opened.values()})
        if total is None:
            total = sum(x.bytes for x in probed[""])
        for i, (prefix, below, n_below) in list(opened.items()):
            target, room = total * i / cuts, total / cuts * (tolerance * fine_every if i % fine_every == 0 else 0.25)
            for x in probed[prefix]:
                if below + x.bytes >= target:
                    break
                below, n_below = below + x.bytes, n_below + x.n
            else:  # no rows at all
                settled[i] = ("", 0)
                del opened[i]
                continue
            under, over = target - below, below + x.bytes - target
            if min(under, over) <= room or x.low == x.high:
                settled[i] = (x.low, n_below) if under <= over else (x.high + "0", n_below + x.n)
                del opened[i]
            else:
                opened[i] = (commonprefix([x.low, x.high]), below, n_below)
    return [settled[i] for i in range(1, cuts)]


def shard_by_bytes(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text",
                   tolerance: float = 0.001, parts_per_shard: int = 8) -> DataFrame:
    """``docs`` with ``size`` (the text's bytes and one), ``shard`` and ``slot``, its place in the shard.

    Every boundary between shards lies within ``tolerance`` of a shard's bytes of its target, or as near as
    whole documents allow. Equal texts are parted only where such a boundary needs it. Rows that
    repeat both id and text stay together. A null text has size 1. Columns of ``docs``
    with one of the three names are replaced. Each shard is put in order by several tasks, ``parts_per_shard``.
    """
    return with_others(docs, [doc_id, text], lambda given: _shard(given, shards, doc_id, text, tolerance, parts_per_shard))


def _shard(docs: DataFrame, shards: int, doc_id: str, text: str, tolerance: float, parts_per_shard: int) -> DataFrame:
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.withColumns({"size": F.octet_length(content).cast("bigint") + 1, "_key": _key(doc_id, content)})
    spark = docs.sparkSession
    narrow = new_work_dir(spark, "shard-keys")
    keyed.select(F.col("_key").alias("key"), "size").write.parquet(narrow)
    splitters = _splitters(spark.read.parquet(narrow), shards * parts_per_shard, parts_per_shard, tolerance)
    below = [0, *(n for _, n in splitters)]
    first_slot = [below[p] - below[p - p % parts_per_shard] for p in range(len(below))]
    keys = F.array(*(F.lit(k) for k, _ in splitters)) if splitters else F.array().cast("array<string>")
    placed = keyed.withColumn("_part", F.size(F.filter(keys, lambda k: k <= F.col("_key"))))
    row = F.row_number().over(Window.partitionBy("_part").orderBy("_key")).cast("bigint") - 1
    start = F.element_at(F.array(*(F.lit(n).cast("bigint") for n in first_slot)), F.col("_part") + 1)
    return (placed.withColumns({"slot": row + start, "shard": F.floor(F.col("_part") / parts_per_shard).cast("int")})
            .drop("_key", "_part"))
