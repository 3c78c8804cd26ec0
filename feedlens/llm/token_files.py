"""Token ids as flat binary files that training jobs can map into memory.

A store is a folder with three files for each part: ``.tokens`` (all ids one after the
other, unsigned little-endian), ``.offsets`` (64-bit, where each document begins in it,
with the total at the end) and ``.docs`` (64-bit document ids); and ``parts``, a small Parquet
table that names the files. Parts hold ascending document ids. Where a part begins in the
whole store is the sum of the parts before it.

Each attempt of a task writes files of its own, and only those of tasks that succeeded are
named in ``parts``: a lost executor or a task run twice leaves unnamed files at most.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.vocab import encoder, read_tokenizer

PARTS_DDL = "part int, name string, width int, n_docs bigint, n_tokens bigint"
DOCS_DDL = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int,
                 doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode all texts, each followed by ``end_id``, into a new store at ``folder``.

    A null text has the end id alone. Documents of equal ids lie side by side, those of a null
    id come first, as id -1. Ids take two bytes if the vocabulary allows it, else four.
    """
    file = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(*file.value)
        kind = np.dtype("<u2" if max(model.size, end_id + 1) <= 1 << 16 else "<u4")
        store, path = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        store.create_dir(path, recursive=True)
        n_docs = total = 0
        with (store.open_output_stream(f"{path}/{name}.tokens") as tokens,
              store.open_output_stream(f"{path}/{name}.offsets") as offsets,
              store.open_output_stream(f"{path}/{name}.docs") as ids):
            offsets.write(np.zeros(1, "<i8").tobytes())
            for batch in batches:
                found, first = model.encode(batch.column(1))
                tokens.write(np.insert(found.astype(kind), first[1:], end_id).tobytes())
                offsets.write((total + first[1:] + np.arange(1, len(first))).astype("<i8").tobytes())
                ids.write(np.asarray(batch.column(0).fill_null(-1)).astype("<i8").tobytes())
                total += len(found) + batch.num_rows
                n_docs += batch.num_rows
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "name": [name], "width": pa.array([kind.itemsize], pa.int32()),
            "n_docs": [n_docs], "n_tokens": [total]})

    ordered = docs.select(F.col(doc_id).cast("bigint"), text).repartitionByRange(doc_id).sortWithinPartitions(doc_id)
    ordered.mapInArrow(write, PARTS_DDL).write.parquet(f"{folder}/parts")


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """The file as an array: mapped into memory on a mounted file system, else read."""
    if store.get_file_info(path).size == 0:
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read_buffer(), kind)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a store, in no order: its id, where it starts among all ids of the
    store, how many ids it has, and the CRC-32 of these as 32-bit little-endian integers."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.schema(PARTS_DDL).parquet(f"{folder}/parts")
    based = parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            tokens = _mapped(store, f"{path}/{row['name']}.tokens", f"<u{row['width']}")
            offsets = _mapped(store, f"{path}/{row['name']}.offsets", "<i8")
            ids = _mapped(store, f"{path}/{row['name']}.docs", "<i8")
            for a in range(0, len(ids), 10_000):
                b = min(a + 10_000, len(ids))
                sums = [zlib.crc32(tokens[x:y].astype("<u4")) for x, y in zip(offsets[a:b], offsets[a + 1:b + 1], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[a:b]), pa.array(offsets[a:b] + row["base"]), pa.array(np.diff(offsets[a:b + 1])),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # A task for each part: with their number given, they aren't merged for being few rows.
    return based.repartitionByRange(max(parts.count(), 1), "part").mapInArrow(read, DOCS_DDL)
